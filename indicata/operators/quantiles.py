"""Exact quantiles without holding a group's values in one task or on the driver.

A quantile by linear interpolation needs the order statistics at ranks
``floor(q (n - 1))`` and the next one. They are found by successive refinement: every
pass counts the values of each pending search interval in buckets (one aggregation,
merged map-side), and each search moves into the bucket that holds its rank, until the
bucket's values are all equal. Only bucket counts reach the driver, at most ``buckets``
per group and rank. The least and the greatest value of an interval always fall in
different buckets, so every search ends; passes with logarithmic buckets in between keep
their number small for values of very different size. Infinite values are counted apart.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _log_scale(v: Column) -> Column:
    return F.signum(v) * F.log1p(F.abs(v))


def exact_order_statistics(
    df: DataFrame, column: str, qs: Sequence[float], by: Sequence[str] = (), buckets: int = 4096
) -> dict[tuple, dict]:
    """Per group (a tuple of ``by`` values): ``n`` and ``q`` for each requested
    quantile, interpolated linearly between order statistics (position q (n - 1)).
    NULL and NaN values are ignored. For quantiles per unit, of which there are many, use
    the approximate sketches in :mod:`indicata.operators.profile`."""
    spark = df.sparkSession
    v = F.col(column)
    values = df.where(v.isNotNull() & ~F.isnan(v)).select(*by, v.cast("double").alias("_v"))
    finite = F.abs("_v") < float("inf")
    stats = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~finite & (F.col("_v") < 0)).alias("_least"),
        F.count_if(~finite & (F.col("_v") > 0)).alias("_most"),
        F.min(F.when(finite, F.col("_v"))).alias("_lo"),
        F.max(F.when(finite, F.col("_v"))).alias("_hi"),
    )
    groups: dict[tuple, dict] = {}
    pending: dict[tuple, tuple[float, float, int]] = {}
    resolved: dict[tuple, float] = {}
    for s in stats.collect():
        key, n = tuple(s[b] for b in by), int(s["_n"])
        groups[key] = {"n": n}
        for rank in {min(math.floor(q * (n - 1)) + up, n - 1) for q in qs for up in (0, 1)}:
            if rank < s["_least"]:
                resolved[(key, rank)] = -math.inf
            elif rank >= n - s["_most"]:
                resolved[(key, rank)] = math.inf
            elif s["_lo"] == s["_hi"]:
                resolved[(key, rank)] = s["_lo"]
            else:
                pending[(key, rank)] = (s["_lo"], s["_hi"], s["_least"])

    search = "_rank long, _lo double, _hi double"
    turn = 0
    while pending:
        if by:
            keys = ", ".join(f"_k{i} {df.schema[b].dataType.simpleString()}" for i, b in enumerate(by))
            rows = [(*key, rank, lo, hi) for (key, rank), (lo, hi, _) in pending.items()]
            searches = spark.createDataFrame(rows, f"{keys}, {search}")
            same = reduce(lambda a, b: a & b, [values[b].eqNullSafe(searches[f"_k{i}"]) for i, b in enumerate(by)])
            joined = values.where(finite).join(searches, same)
        else:
            wanted = [
                F.struct(F.lit(rank).cast("long").alias("_rank"), F.lit(lo).alias("_lo"), F.lit(hi).alias("_hi"))
                for (_, rank), (lo, hi, _) in pending.items()
            ]
            joined = values.where(finite).select("_v", F.explode(F.array(*wanted)).alias("_s")).select("_v", "_s.*")
        scale = _log_scale if turn % 2 else lambda c: c / 2
        low, high, at = scale(F.col("_lo")), scale(F.col("_hi")), scale(F.col("_v"))
        share = F.when(high > low, (at / 2 - low / 2) / (high / 2 - low / 2)).otherwise(0.0)
        counts = (
            joined.where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
            .groupBy(*(f"_k{i}" for i in range(len(by))), "_rank", F.least(F.floor(share * buckets).cast("int"), F.lit(buckets - 1)).alias("_b"))
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
            .collect()
        )
        found: dict[tuple, list] = {}
        for r in counts:
            found.setdefault((tuple(r[f"_k{i}"] for i in range(len(by))), r["_rank"]), []).append((r["_b"], r["_c"], r["_bmin"], r["_bmax"]))
        narrowed = {}
        for wanted_rank, (_, _, below) in pending.items():
            for _, c, least, most in sorted(found[wanted_rank]):
                if wanted_rank[1] < below + c:
                    if least == most:
                        resolved[wanted_rank] = least
                    else:
                        narrowed[wanted_rank] = (least, most, below)
                    break
                below += c
        pending = narrowed
        turn += 1

    for key, g in groups.items():
        for q in qs:
            p = q * (g["n"] - 1)
            k = math.floor(p)
            low_value, high_value = resolved[(key, k)], resolved[(key, min(k + 1, g["n"] - 1))]
            g[q] = low_value if p == k or low_value == high_value else low_value + (p - k) * (high_value - low_value)
    return groups
