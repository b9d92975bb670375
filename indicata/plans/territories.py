"""How territories stand: inequality inside each state, and distance from the target path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.functions.codes import target_gap
from indicata.functions.numeric import in_range, mean_2dp, pct, present, round2, stddev_2dp
from indicata.plans.gold import municipal_network, state_of
from indicata.plans.silver import passing_rows
from indicata.sources.tables import read_entity

GRADE = 2
_TWO_PLACES = "decimal(20,2)"


def state_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: how far the municipal-network rates of its municipalities lie
    apart and the percentage of critical ones. Every municipality weighs the same, however
    many rows it has; codes of no state are left out."""
    rows = municipal_network(passing_rows(spark, data_dir, L.INDICADOR_MUNICIPIO)).where(F.col("serie") == GRADE)
    units = rows.groupBy("id_municipio", "ano").agg(mean_2dp("taxa_alfabetizacao").alias("taxa"))
    return (
        units.withColumn("sigla_uf", state_of())
        .where(F.col("sigla_uf").isNotNull())
        .groupBy("sigla_uf", "ano")
        .agg(
            F.count(F.lit(1)).alias("municipios"),
            mean_2dp("taxa").alias("taxa_media"),
            F.min("taxa").alias("taxa_min"),
            F.max("taxa").alias("taxa_max"),
            stddev_2dp("taxa").alias("taxa_desvio"),
            pct(F.count_if(F.col("taxa") < L.RISK_CUTS[0]), F.count(F.lit(1)), scale=2).alias("pct_critico"),
        )
    )


def _target_paths(targets: DataFrame, code: str) -> DataFrame:
    """Per territory the targets of its newest year, the largest of each where it has several rows."""
    per_year = (
        targets.where(F.col(code).isNotNull() & F.col("ano").between(L.YEAR_MIN, L.YEAR_MAX))
        .groupBy(F.col(code).alias("territorio"), "ano")
        .agg(*(F.max(round2(present(t))).alias(t) for t in L.TARGETS))
    )
    newest = F.max_by(F.array(*L.TARGETS), "ano").alias("metas")
    return per_year.groupBy("territorio").agg(newest)


def target_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and municipality and year since 2024: the mean municipal-network rate, the
    target of that year, whether the territory is on its path, and the percentage points it has
    to gain each year to reach the 2030 target."""
    parts = []
    for level, results, targets, code in (
        ("municipio", L.INDICADOR_MUNICIPIO, L.META_MUNICIPIO, "id_municipio"),
        ("uf", L.INDICADOR_UF, L.META_UF, "sigla_uf"),
    ):
        rows = municipal_network(passing_rows(spark, data_dir, results)).where(
            (F.col("serie") == GRADE)
            & F.col("ano").between(L.TARGET_YEARS[0], L.TARGET_YEARS[-1])
            & in_range("taxa_alfabetizacao", L.RATE_MIN, L.RATE_MAX)
        )
        rates = rows.groupBy(F.col(code).alias("territorio"), "ano").agg(mean_2dp("taxa_alfabetizacao").alias("taxa"))
        paths = _target_paths(read_entity(spark, data_dir, targets), code)
        parts.append(rates.join(paths, "territorio", "left").withColumn("nivel", F.lit(level)))
    rows = parts[0].unionByName(parts[1])
    rows = rows.withColumn("meta_ano", F.get("metas", F.col("ano") - L.TARGET_YEARS[0])).withColumn("gap", target_gap("taxa", "meta_ano"))
    missing = F.get("metas", F.lit(len(L.TARGETS) - 1)).cast(_TWO_PLACES) - F.col("taxa").cast(_TWO_PLACES)
    yearly = F.round(F.try_divide(missing, (L.TARGET_YEARS[-1] - F.col("ano")).cast("decimal(4,0)")), 2).cast("double")
    return rows.select(
        "nivel",
        "territorio",
        "ano",
        "taxa",
        "meta_ano",
        "gap",
        (F.col("gap") >= 0).alias("no_caminho"),
        F.when(yearly.isNotNull(), F.greatest(yearly, F.lit(0.0))).alias("ganho_anual"),
    )
