"""Gold layer: the four published views and their publication.

- ``alfabetizacao_por_municipio``: municipal-network results with the unit's 2025 and
  2030 targets, gap and attainment status.
- ``evolucao_temporal``: statistics of the municipal-network rate per state, year and
  grade, from the state results.
- ``ranking_municipios``: every municipal-network result ranked within its state and
  year.
- ``comparacao_metas_nacionais``: each state's total-network mean rate against the
  national and the state 2025 targets.

View builders take silver rows (rounded, flagged, passing) so they work on rows read
back from the lake or computed on the fly. ``gold_publish`` reads the stored, typed
silver layer and writes each view partitioned by year.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata import literacy as L
from indicata.context import RunContext
from indicata.functions.codes import prefix_lookup, target_gap, target_status
from indicata.functions.numeric import mean_2dp
from indicata.operators.aggregates import grouped_stats
from indicata.operators.ranking import rank_within
from indicata.operators.transforms import lineage_stamp, project_rename, segment_filter
from indicata.plans.concurrency import each
from indicata.plans.silver import VERDICT, bronze_schema, passing_rows
from indicata.sources.lake import Lake, partition_overwrite, partitioned_scan


def state_of(code: str = "id_municipio") -> Column:
    """State code of a municipality from its two-digit prefix; NULL when unknown."""
    return prefix_lookup(code, 2, L.STATE_BY_PREFIX)


def municipal_network(df: DataFrame) -> DataFrame:
    """Rows of the municipal school network."""
    return segment_filter(df, rede=L.MUNICIPAL_NETWORK)


def unit_attainment(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Municipal-network results left-joined to the unit's targets of the same year.

    Every matching target row yields a row, so repeated target keys multiply results
    (the duplicate-key audit reports them); an unmatched result keeps NULL targets and
    counts as not met. The join is left to the planner: both sides grow with the data,
    and adaptive execution splits skewed keys.
    """
    facts = municipal_network(results).select(
        "id_municipio", "ano", "serie", "taxa_alfabetizacao", "media_portugues"
    )
    tgt = project_rename(
        targets,
        {
            "id_municipio": "id_municipio",
            "ano": "ano",
            "meta_alfabetizacao_2025": "meta_2025",
            "meta_alfabetizacao_2030": "meta_2030",
            "nivel_alfabetizacao": "nivel_alfabetizacao",
        },
    )
    joined = facts.join(tgt, ["id_municipio", "ano"], "left")
    return joined.select(
        "id_municipio",
        "ano",
        "serie",
        F.lit(L.REDE_LABELS[L.MUNICIPAL_NETWORK]).alias("rede"),
        "taxa_alfabetizacao",
        "media_portugues",
        "meta_2025",
        "meta_2030",
        "nivel_alfabetizacao",
        target_gap("taxa_alfabetizacao", "meta_2025").alias("gap_meta_2025"),
        target_status("taxa_alfabetizacao", "meta_2025", L.MET, L.NOT_MET).alias("status_meta_2025"),
    )


def state_trend(state_results: DataFrame) -> DataFrame:
    """Rate statistics per (state, year, grade) of the municipal network; codes compared
    as stored and NULL grades grouped together."""
    return grouped_stats(
        municipal_network(state_results),
        ["sigla_uf", "ano", "serie"],
        "taxa_alfabetizacao",
        extra_means={"media_portugues_media": "media_portugues"},
    )


def unit_ranking(results: DataFrame) -> DataFrame:
    """Every municipal-network result with its state and its rank by rate within
    (state, year); grade is not part of the group and NULL states form one group."""
    facts = municipal_network(results).select(
        "id_municipio",
        state_of().alias("sigla_uf"),
        "ano",
        "serie",
        F.lit(L.REDE_LABELS[L.MUNICIPAL_NETWORK]).alias("rede"),
        "taxa_alfabetizacao",
        "media_portugues",
    )
    return rank_within(facts, ["sigla_uf", "ano"], "taxa_alfabetizacao", descending=True, out="ranking_uf")


def target_comparison(state_results: DataFrame, national: DataFrame, state_targets: DataFrame) -> DataFrame:
    """Total-network mean rate per (state, year) against the national and the state 2025
    targets. Status follows the national target. Repeated target keys multiply rows.

    The target tables are small and fixed in size; the planner broadcasts them by their
    measured size rather than by a hint.
    """
    rates = (
        segment_filter(state_results, rede=L.TOTAL_NETWORK)
        .groupBy("sigla_uf", "ano")
        .agg(mean_2dp("taxa_alfabetizacao").alias("taxa_uf"))
    )
    nat = national.select(
        "ano",
        F.col("meta_alfabetizacao_2025").alias("meta_nacional_2025"),
        F.col("meta_alfabetizacao_2030").alias("meta_nacional_2030"),
    )
    reg = state_targets.select("ano", "sigla_uf", F.col("meta_alfabetizacao_2025").alias("meta_uf_2025"))
    joined = rates.join(nat, ["ano"], "left").join(reg, ["ano", "sigla_uf"], "left")
    return joined.select(
        "ano",
        "sigla_uf",
        "taxa_uf",
        "meta_nacional_2025",
        "meta_nacional_2030",
        "meta_uf_2025",
        target_gap("taxa_uf", "meta_nacional_2025").alias("gap_meta_nacional"),
        target_gap("taxa_uf", "meta_uf_2025").alias("gap_meta_uf"),
        target_status("taxa_uf", "meta_nacional_2025", L.MET, L.NOT_MET).alias("status_meta"),
    )


def build_views(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four views from passing silver rows keyed by entity name."""
    return {
        L.VIEW_UNIT_ATTAINMENT: unit_attainment(silver["indicador_municipio"], silver["meta_municipio"]),
        L.VIEW_STATE_TREND: state_trend(silver["indicador_uf"]),
        L.VIEW_UNIT_RANKING: unit_ranking(silver["indicador_municipio"]),
        L.VIEW_TARGET_COMPARISON: target_comparison(
            silver["indicador_uf"], silver["meta_brasil"], silver["meta_uf"]
        ),
    }


def silver_from_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Passing silver rows of every entity, computed from the raw tables without writing."""
    return {spec.name: passing_rows(spark, data_dir, spec) for spec in L.ENTITIES}


def pass_schema(spec: L.EntitySpec) -> T.StructType:
    """Schema of a silver pass table as stored (``ano`` comes from the directory)."""
    fields = list(bronze_schema(spec).fields)
    if spec.decode:
        fields.append(T.StructField("rede_desc", T.StringType()))
    fields.append(T.StructField("_silver_processed_at", T.StringType()))
    fields += [T.StructField(r.flag, T.BooleanType()) for r in spec.rules]
    fields.append(T.StructField(VERDICT, T.BooleanType()))
    return T.StructType(fields)


def silver_from_lake(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The stored silver pass tables, read with their declared schemas."""
    return {spec.name: partitioned_scan(spark, lake.silver_pass(spec.name), pass_schema(spec)) for spec in L.ENTITIES}


def stamped_view(view: DataFrame, run: RunContext) -> DataFrame:
    return lineage_stamp(view, {"_gold_processed_at": run.stamp, "_ingestion_date": run.date})


def published_view_schemas(spark: SparkSession, lake: Lake, run: RunContext) -> dict[str, T.StructType]:
    """Schema of each gold view as stored (stamps included), known without reading it."""
    views = build_views(silver_from_lake(spark, lake))
    return {name: stamped_view(views[name], run).schema for name in L.GOLD_VIEWS}


def gold_publish(spark: SparkSession, lake: Lake, run: RunContext) -> DataFrame:
    """Build the four views from the stored silver layer, stamp them, write each one
    partitioned by year (replacing only the years present) and report row counts, which
    are observed during the writes."""
    views = build_views(silver_from_lake(spark, lake))

    def publish(name: str) -> tuple[str, int]:
        stamped = stamped_view(views[name], run)
        return name, partition_overwrite(stamped, lake.gold(name), ("ano",))

    return spark.createDataFrame(each(publish, L.GOLD_VIEWS), "visao string, linhas bigint")
