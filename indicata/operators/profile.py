"""Distributed profiling: shape, periods, missing values, frequencies, distinct counts,
descriptive statistics, histograms, kernel density and box-plot figures.

Each profile is one or two aggregations that return a small table. Where a profile
needs global scalars first (the histogram's range, the density's bandwidth), those come
from one aggregate pass and are folded into the second pass as literals.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.functions.numeric import is_missing, present, round2
from indicata.operators.quantiles import exact_order_statistics

_NUMERIC = (T.DoubleType, T.FloatType)
QUARTILES = (0.25, 0.5, 0.75)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns and ``name:type`` of every column in table order."""
    parts = []
    for name, df in tables.items():
        types = ", ".join(f"{c}:{t}" for c, t in df.dtypes)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("linhas")).select(
                F.lit(name).alias("tabela"),
                "linhas",
                F.lit(len(df.columns)).cast("int").alias("colunas"),
                F.lit(types).alias("tipos"),
            )
        )
    return _union(parts)


def periods(tables: Mapping[str, DataFrame], period: str = "ano") -> DataFrame:
    """Per table: the ascending list of distinct present periods. Sets are merged
    map-side, so the list costs as much as the number of distinct periods."""
    parts = [
        df.agg(F.sort_array(F.collect_set(period)).alias("anos")).select(F.lit(name).alias("tabela"), "anos")
        for name, df in tables.items()
    ]
    return _union(parts)


def _missing(df: DataFrame, name: str):
    field = df.schema[name]
    c = F.col(f"`{name}`")
    return (c.isNull() | F.isnan(c)) if isinstance(field.dataType, _NUMERIC) else c.isNull()


def nulls(df: DataFrame) -> DataFrame:
    """Missing values (NULL or NaN) per column with any, and their percentage of rows
    (1 decimal); one extra row with a NULL column name gives the table's total missing
    cells and their share of all cells. Worst first. One aggregation."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)]
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("coluna"), F.col(f"_m{i}").alias("nulos")) for i, c in enumerate(cols)]
    total = sum((F.col(f"_m{i}") for i in range(len(cols))), F.lit(0))
    entries.append(F.struct(F.lit(None).cast("string").alias("coluna"), total.alias("nulos")))
    long = counts.select("_rows", F.explode(F.array(*entries)).alias("e")).select("_rows", "e.*")
    cells = F.when(F.col("coluna").isNull(), F.col("_rows") * len(cols)).otherwise(F.col("_rows"))
    share = F.round(F.try_divide(F.col("nulos").cast("decimal(38,6)") * 100, cells.cast("decimal(38,6)")), 1)
    return (
        long.where(F.col("nulos") > 0)
        .select("coluna", F.col("nulos").cast("long").alias("nulos"), share.cast("double").alias("pct"))
        .orderBy(F.col("pct").desc(), F.col("coluna").asc_nulls_last())
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each present value of each column, values compared as text."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).cast("string").alias("valor")) for c in columns])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.*")
        .where(F.col("valor").isNotNull())
        .groupBy("coluna", "valor")
        .agg(F.count(F.lit(1)).alias("frequencia"))
    )


def distinct_count(df: DataFrame, column: str, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct present values of one column: exact, or a HyperLogLog++ estimate whose
    sketches merge map-side (relative standard deviation ``rsd``)."""
    c = F.col(column)
    agg = F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)
    return df.agg(agg.alias("distintos"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column over present values: count, mean, sample deviation, min, interpolated
    quartiles and max, to 2 decimals. The moments of all columns come from one
    aggregation; quartiles are exact order statistics found by distributed refinement,
    never by gathering a column's values in one task."""
    spark = df.sparkSession
    moments = []
    for i, c in enumerate(columns):
        v = present(c)
        moments += [
            F.count(v).alias(f"_n{i}"),
            F.avg(v).alias(f"_mean{i}"),
            F.stddev_samp(v).alias(f"_std{i}"),
            F.min(v).alias(f"_min{i}"),
            F.max(v).alias(f"_max{i}"),
        ]
    m = df.agg(*moments).first()
    rows = []
    for i, c in enumerate(columns):
        n, mean, std, lo, hi = m[5 * i : 5 * i + 5]
        q = exact_order_statistics(df, c, QUARTILES).get((), {}) if n else {}
        rows.append((c, int(n), mean, std, lo, q.get(0.25), q.get(0.5), q.get(0.75), hi))
    raw = spark.createDataFrame(
        rows,
        "coluna string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double",
    )
    return raw.select("coluna", "count", *[round2(c).alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")])


def value_range(df: DataFrame, column: str) -> tuple[float | None, float | None, int, float | None]:
    """Min, max, count and sample deviation of present values: four scalars."""
    v = present(column)
    r = df.agg(F.min(v), F.max(v), F.count(v), F.stddev_samp(v)).first()
    return r[0], r[1], int(r[2]), r[3]


def histogram(df: DataFrame, column: str, bins: int = 40) -> DataFrame:
    """Equal-width bins from min to max: bin i holds min + (i-1)w <= v < min + iw, the
    maximum goes to the last bin, empty bins are listed, and min = max gives one bin."""
    lo, hi, n, _ = value_range(df, column)
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, contagem bigint")
    k = 1 if hi == lo else bins
    width = (hi - lo) / k if k > 1 else 0.0
    v = present(column)
    idx = F.lit(1) if k == 1 else F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(k))
    counts = df.where(~is_missing(column)).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("contagem"))
    grid = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    upper = F.lit(hi) if k == 1 else F.lit(lo) + F.col("bin") * F.lit(width)
    return (
        grid.join(counts, ["bin"], "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            F.when(F.col("bin") == k, F.lit(hi)).otherwise(upper).alias("upper"),
            F.coalesce(F.col("contagem"), F.lit(0)).alias("contagem"),
        )
        .orderBy("bin")
    )


def density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from min to max, with
    Scott's bandwidth h = s n^(-1/5). Equal values are counted first; each distinct value
    then contributes to every grid point with its count as weight."""
    lo, hi, n, s = value_range(df, column)
    spark = df.sparkSession
    if n < 2 or not s:
        return spark.createDataFrame([], "k int, ponto double, densidade double")
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    k = F.explode(F.sequence(F.lit(1), F.lit(points))).alias("k")
    equal = df.where(~is_missing(column)).groupBy(F.col(column).alias("x")).agg(F.count(F.lit(1)).alias("w"))
    v = equal.select("x", "w", k)
    g = F.lit(lo) + (F.col("k") - 1) * F.lit(step)
    z = (g - F.col("x")) / F.lit(h)
    sums = v.groupBy("k").agg(F.sum(F.col("w") * F.exp(-(z * z) / 2)).alias("_s"))
    return sums.select(
        F.col("k").cast("int").alias("k"),
        (F.lit(lo) + (F.col("k") - 1) * F.lit(step)).alias("ponto"),
        (F.col("_s") * F.lit(norm)).alias("densidade"),
    ).orderBy("k")


def box_stats(df: DataFrame, by: str, column: str) -> DataFrame:
    """Per group: count, quartiles (linear interpolation), IQR, whiskers (the most
    extreme values within 1.5 IQR of the box) and the number of values beyond them.
    Quartiles are exact order statistics found by distributed refinement; whiskers and
    outliers are one aggregation after joining each row to its group's fences (one row
    per group)."""
    spark = df.sparkSession
    vals = df.where(F.col(by).isNotNull() & ~is_missing(column)).select(by, F.col(column).alias("_v"))
    stats = exact_order_statistics(vals, "_v", QUARTILES, by=[by])
    dtype = df.schema[by].dataType.simpleString()
    q = spark.createDataFrame(
        [(k[0], g["n"], g[0.25], g[0.5], g[0.75]) for k, g in stats.items()],
        f"`{by}` {dtype}, n bigint, q1 double, mediana double, q3 double",
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(by, (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"), (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"))
    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    tails = vals.join(fences, [by]).groupBy(by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("bigode_inf"),
        F.max(F.when(inside, F.col("_v"))).alias("bigode_sup"),
        F.count_if(~inside).alias("outliers"),
    )
    return q.join(tails, [by]).select(by, "n", "q1", "mediana", "q3", "iqr", "bigode_inf", "bigode_sup", "outliers")


def approx_quartiles(df: DataFrame, keys: Sequence[str], column: str, accuracy: int = 10000) -> DataFrame:
    """Per group: row count and approximate quartiles that are values of the group, from
    mergeable quantile sketches (rank error about n / ``accuracy``)."""
    q = F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *keys, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )
