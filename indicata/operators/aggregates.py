"""Grouped statistics, per-key selection, period comparisons and count reports.

Everything here is a map-side-combinable aggregate (count, sum, min, max, max of a
struct), so hot keys are pre-aggregated in each task before the shuffle. Global scalars
such as "the latest year" are one-row aggregates: rows are matched to them with an
equi-join against that single broadcast row, or, where a job needs them as values
(the first and last period of a comparison), the two scalars are collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.functions.numeric import hundredths, mean_2dp, pct, round2, stddev_2dp


def grouped_stats(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    prefix: str = "taxa",
    extra_means: Mapping[str, str] | None = None,
) -> DataFrame:
    """Mean, min, max and sample standard deviation of ``measure`` per group, plus the
    mean of each ``extra_means`` column; all rounded to 2 decimals. Missing values are
    skipped; a group without values gives NULL, and the deviation needs two values."""
    aggs = [
        mean_2dp(measure).alias(f"{prefix}_media"),
        round2(F.min(F.when(~F.isnan(measure), F.col(measure)))).alias(f"{prefix}_min"),
        round2(F.max(F.when(~F.isnan(measure), F.col(measure)))).alias(f"{prefix}_max"),
        stddev_2dp(measure).alias(f"{prefix}_desvio"),
    ]
    for out, col in (extra_means or {}).items():
        aggs.append(mean_2dp(col).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest row when compared on ``order`` (default: all other
    columns in table order) with NULL lowest and NaN highest. NULL keys are equal to
    each other. A ``max`` over a struct is a partial aggregate, so a key holding a third
    of all rows is reduced inside each task before the shuffle."""
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    tail = [c for c in rest if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + tail])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def latest_rows(df: DataFrame, period: str, anchor: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose ``period`` equals the largest period of ``anchor`` (``df``
    itself by default). The maximum is a one-row aggregate, matched by an equi-join
    against that broadcast row."""
    src = anchor if anchor is not None else df
    latest = F.broadcast(src.agg(F.max(period).alias("_latest")))
    return df.join(latest, df[period] == latest["_latest"], "left_semi")


def period_pivot_delta(
    df: DataFrame,
    key: str,
    period: str,
    measure: str,
    first_col: str = "taxa_inicial",
    last_col: str = "taxa_final",
    delta_col: str = "variacao_pp",
) -> DataFrame:
    """Per key: mean of ``measure`` in the first and in the last period present in the
    whole input, and their difference (2 decimals).

    The two periods are two scalars from one aggregate over the period column; the
    means are then one conditional aggregation per key, merged map-side, so no step
    gathers keys in one task. A key missing either period gets NULL there; with a
    single period the delta is NULL.
    """
    first, last = df.agg(F.min(period), F.max(period)).first()
    h = hundredths(measure)

    def mean_at(p: object) -> Column:
        at = F.col(period) == F.lit(p)
        s = F.sum(F.when(at, h))
        n = F.count(F.when(at, h))
        rounded = F.signum(s) * F.call_function("div", F.abs(s) * 2 + n, n * 2)
        return F.when(n > 0, rounded / 100).cast("double")

    out = df.groupBy(key).agg(mean_at(first).alias(first_col), mean_at(last).alias(last_col))
    delta = round2(F.col(last_col) - F.col(first_col)) if first != last else F.lit(None).cast("double")
    return out.select(
        key,
        F.lit(first).cast(df.schema[period].dataType).alias("ano_inicial"),
        F.lit(last).cast(df.schema[period].dataType).alias("ano_final"),
        first_col,
        last_col,
        delta.alias(delta_col),
    )


def status_summary(df: DataFrame, keys: Sequence[str], gap: str, count_col: str, mean_col: str) -> DataFrame:
    """Rows and mean non-NULL gap (2 decimals) per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col), mean_2dp(gap).alias(mean_col))


def band_distribution(df: DataFrame, band: str, measure: str, count_col: str, mean_col: str) -> DataFrame:
    """Rows and mean value per band, largest band first."""
    return (
        df.groupBy(band)
        .agg(F.count(F.lit(1)).alias(count_col), mean_2dp(measure).alias(mean_col))
        .orderBy(F.col(count_col).desc(), F.col(band))
    )


def table_counts(tables: Mapping[str, DataFrame], label: str, count_col: str = "linhas") -> DataFrame:
    """One labelled row count per table."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(label), count_col) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def share_report(met: Column, total: Column) -> list[Column]:
    """Percentages of ``met`` and of the rest within ``total`` (1 decimal, 0 when empty)."""
    return [pct(met, total).alias("pct_atingiu"), pct(total - met, total).alias("pct_abaixo")]
