"""Gold views, audits and reports as jobs over a data folder.

Every function here takes ``(spark, data_dir)``, reads the raw tables of that folder,
applies the silver rules on the fly and returns a lazy DataFrame. Nothing is written;
the publishing jobs live in :mod:`indicata.plans.batch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.functions.numeric import mean_2dp, pct
from indicata.operators import audits
from indicata.operators.aggregates import status_summary
from indicata.operators.ranking import rank_within
from indicata.plans import gold
from indicata.plans.silver import passing_rows
from indicata.session import fresh_dir
from indicata.sources.tables import read_entity


def _silver(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return passing_rows(spark, data_dir, L.ENTITY_BY_NAME[name])


def unit_attainment_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipal-network results per municipality and year with their 2025 and 2030
    targets, gap to the 2025 target and attainment status."""
    return gold.unit_attainment(_silver(spark, data_dir, "indicador_municipio"), _silver(spark, data_dir, "meta_municipio"))


def state_trend_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum, maximum and deviation of the municipal-network rate per state,
    year and grade, from the state results."""
    return gold.state_trend(_silver(spark, data_dir, "indicador_uf"))


def unit_ranking_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every municipal-network result ranked by rate within its state and year."""
    return gold.unit_ranking(_silver(spark, data_dir, "indicador_municipio"))


def state_target_comparison_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's total-network mean rate per year against national and state targets."""
    return gold.target_comparison(
        _silver(spark, data_dir, "indicador_uf"),
        _silver(spark, data_dir, "meta_brasil"),
        _silver(spark, data_dir, "meta_uf"),
    )


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(municipality, year, grade) keys that occur more than once in the attainment view."""
    return audits.duplicate_keys(unit_attainment_view(spark, data_dir), ["id_municipio", "ano", "serie"])


def audit_required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: attainment-view rows missing the municipality, year or rate (expected 0)."""
    return audits.rows_missing(unit_attainment_view(spark, data_dir), ["id_municipio", "ano", "taxa_alfabetizacao"])


def audit_code_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attainment-view municipality codes that are not exactly seven ASCII digits."""
    return audits.malformed_keys(unit_attainment_view(spark, data_dir), "id_municipio").select("id_municipio")


def audit_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attainment-view rows whose rate lies outside 0-100 (silver rejects them)."""
    view = unit_attainment_view(spark, data_dir)
    return audits.out_of_range(view, "taxa_alfabetizacao", L.RATE_MIN, L.RATE_MAX).select(
        "id_municipio", "ano", "taxa_alfabetizacao"
    )


def audit_ranking_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """States of the ranking view with no trend row for the same state and year."""
    ranked = gold.municipal_network(_silver(spark, data_dir, "indicador_municipio"))
    return audits.orphans(
        ranked.select(gold.state_of().alias("sigla_uf"), "ano"), state_trend_view(spark, data_dir), ["sigla_uf", "ano"], "sigla_uf"
    )


def top10_per_state(spark: SparkSession, data_dir: str, year: int = 2024, k: int = 10) -> DataFrame:
    """The ten best municipalities per state by rate in ``year`` (ties at the cut kept,
    NULL state included), ordered by state, rank and code."""
    # Ranks are within a year, so the year is chosen before ranking, in both of its scans.
    ranked = gold.unit_ranking(_silver(spark, data_dir, "indicador_municipio").where(F.col("ano") == year))
    return (
        ranked.where(F.col("ranking_uf") <= k)
        .select("sigla_uf", "id_municipio", "taxa_alfabetizacao", "ranking_uf")
        .orderBy(
            F.col("sigla_uf").asc_nulls_last(),
            F.col("ranking_uf").asc_nulls_last(),
            F.col("id_municipio").asc_nulls_last(),
        )
    )


def state_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state trend view ordered by state, year and grade, NULLs first."""
    return state_trend_view(spark, data_dir).select(
        "sigla_uf", "ano", "serie", "taxa_media", "taxa_min", "taxa_max", "taxa_desvio"
    ).orderBy(F.col("sigla_uf").asc_nulls_first(), F.col("ano").asc_nulls_first(), F.col("serie").asc_nulls_first())


def attainment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and attainment status: rows and mean gap to the 2025 target."""
    return status_summary(
        unit_attainment_view(spark, data_dir), ["ano", "status_meta_2025"], "gap_meta_2025", "municipios", "gap_medio"
    )


def state_target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target comparison ordered by year, mean rate and state, NULLs first."""
    return state_target_comparison_view(spark, data_dir).select(
        "sigla_uf", "ano", "taxa_uf", "meta_nacional_2025", "meta_uf_2025", "gap_meta_nacional", "gap_meta_uf", "status_meta"
    ).orderBy(F.col("ano").asc_nulls_first(), F.col("taxa_uf").asc_nulls_first(), F.col("sigla_uf").asc_nulls_first())


def state_attainment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: municipal-network rows, how many met the 2025 target, how
    many have no target, and the share met among those with a target."""
    view = unit_attainment_view(spark, data_dir).withColumn("sigla_uf", gold.state_of())
    out = view.groupBy("sigla_uf", "ano").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("status_meta_2025") == L.MET).alias("atingiu"),
        F.count_if(F.col("meta_2025").isNull()).alias("sem_meta"),
    )
    return out.withColumn(
        "pct_atingiu", pct(F.col("atingiu"), F.col("linhas") - F.col("sem_meta"), empty=None)
    )


def unit_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities ranked within state and year by shortfall to the 2025 target:
    priority 1 is the most negative gap; ties share a rank."""
    view = (
        unit_attainment_view(spark, data_dir)
        .where(F.col("gap_meta_2025").isNotNull())
        .select("id_municipio", gold.state_of().alias("sigla_uf"), "ano", "serie", "gap_meta_2025")
    )
    # Ranking reads its rows twice; written once, the target join runs once.
    path = fresh_dir(spark, "gaps")
    view.write.parquet(path)
    gaps = spark.read.schema(view.schema).parquet(path)
    return rank_within(gaps, ["sigla_uf", "ano"], "gap_meta_2025", descending=False, out="prioridade")


def state_municipal_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean of municipal results per known state, year and grade beside the state
    table's own figure, with their difference; a side with no data is NULL."""
    muni = (
        gold.municipal_network(_silver(spark, data_dir, "indicador_municipio"))
        .withColumn("sigla_uf", gold.state_of())
        .where(F.col("sigla_uf").isNotNull())
        .groupBy("sigla_uf", "ano", "serie")
        .agg(F.count(F.lit(1)).alias("n_municipios"), mean_2dp("taxa_alfabetizacao").alias("taxa_municipios"))
    )
    state = state_trend_view(spark, data_dir).select("sigla_uf", "ano", "serie", F.col("taxa_media").alias("taxa_uf"))
    keys = ["sigla_uf", "ano", "serie"]
    on = [muni[k].eqNullSafe(state[k]) for k in keys]
    joined = muni.join(state, on[0] & on[1] & on[2], "full_outer")
    return joined.select(
        *[F.coalesce(muni[k], state[k]).alias(k) for k in keys],
        F.coalesce(F.col("n_municipios"), F.lit(0)).alias("n_municipios"),
        "taxa_municipios",
        "taxa_uf",
        F.round(F.col("taxa_municipios") - F.col("taxa_uf"), 2).alias("diferenca"),
    )


def audit_target_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows whose yearly path goes down somewhere between 2024 and 2030 (a path
    must never decrease), for the three target tables: the row's territory, year and
    how many targets lie below the last known one before them."""
    specs = [(L.META_BRASIL, F.lit(None).cast("string")), (L.META_UF, F.col("sigla_uf")), (L.META_MUNICIPIO, F.col("id_municipio"))]
    parts = []
    for spec, territory in specs:
        rows = read_entity(spark, data_dir, spec)
        steps = [
            F.coalesce((F.col(target) < F.coalesce(*reversed(L.TARGETS[:i]))).cast("int"), F.lit(0))
            for i, target in enumerate(L.TARGETS) if i
        ]
        down = sum(steps[1:], steps[0])
        parts.append(
            rows.select(
                F.lit(spec.name).alias("entidade"), territory.alias("territorio"), "ano", down.alias("quedas")
            ).where(F.col("quedas") > 0)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revised_result_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipal result keys delivered more than once with different rates (revisions),
    with the number of distinct rates and their range. A missing rate counts as a version
    of its own. One aggregation by key."""
    rows = read_entity(spark, data_dir, L.INDICADOR_MUNICIPIO)
    out = rows.groupBy("ano", "id_municipio", "serie", "rede").agg(
        (F.count_distinct("taxa_alfabetizacao") + F.max(F.col("taxa_alfabetizacao").isNull().cast("int"))).alias("versoes"),
        F.min("taxa_alfabetizacao").alias("taxa_min"),
        F.max("taxa_alfabetizacao").alias("taxa_max"),
    )
    return out.where(F.col("versoes") > 1)


def unit_trend_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each municipality's municipal-network rate per grade.

    Rows are first reduced to one mean per (municipality, grade, year), a partial
    aggregate, so repeated deliveries of one key never pile into one task; the lag to
    the previous assessed year then runs over at most one row per year of a unit."""
    rows = gold.municipal_network(_silver(spark, data_dir, "indicador_municipio"))
    per_year = rows.groupBy("id_municipio", "serie", "ano").agg(
        F.count(F.lit(1)).alias("linhas"), mean_2dp("taxa_alfabetizacao").alias("taxa_media")
    )
    w = Window.partitionBy("id_municipio", "serie").orderBy("ano")
    return per_year.select(
        "id_municipio",
        "serie",
        "ano",
        "linhas",
        "taxa_media",
        F.lag("ano").over(w).alias("ano_anterior"),
        F.round(F.col("taxa_media") - F.lag("taxa_media").over(w), 2).alias("variacao_pp"),
    )
