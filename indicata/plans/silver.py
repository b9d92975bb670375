"""Silver layer: clean, flag and route every bronze row.

Each entity's rows are rounded (rates, scores, targets to 2 decimals, half up), the
network code is decoded for result tables, and every row gets one never-NULL flag per
rule plus the verdict ``_dq_passou``. Passing rows go to ``silver/pass/<entity>``
partitioned by year; rejected rows, with the reasons they failed, go to the run date's
quarantine partition. Silver keeps repeated rows: deduplication is an explicit,
separate operator.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.context import RunContext
from indicata.functions.codes import code_decode
from indicata.functions.numeric import round2
from indicata.literacy import ENTITIES, ENTITY_BY_NAME, EntitySpec
from indicata.operators.quality import quarantine_reason, routing_counts, row_flags, split_routes
from indicata.operators.transforms import round_by_prefix
from indicata.plans.concurrency import each
from indicata.session import fresh_dir
from indicata.sources.lake import Lake, overwrite_partition, partition_overwrite, partitioned_scan, read_folder
from indicata.sources.tables import read_entity

VERDICT = "_dq_passou"


def refine(df: DataFrame, spec: EntitySpec, run: RunContext | None = None) -> DataFrame:
    """Round, decode and flag one entity's rows (no rows are dropped)."""
    out = df.withColumns({c: round2(c) for c in spec.round_cols})
    if spec.round_prefix:
        out = round_by_prefix(out, spec.round_prefix)
    if spec.decode:
        out = out.withColumn("rede_desc", code_decode("rede", spec.decode))
    if run is not None:
        out = out.withColumn("_silver_processed_at", F.lit(run.stamp))
    return row_flags(out, spec.rules, VERDICT)


def passing(flagged: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rows whose verdict is true. The plain predicates implied by the gating rules on
    unrounded columns are stated as well, so they reach the scan as pushed filters (and
    prune year partitions of a lake table); the verdict stays the deciding test."""
    rounded = set(spec.round_cols)
    out = flagged
    for rule in spec.rules:
        if rule.gating and rule.column not in rounded:
            out = out.where(rule.pushable())
    return out.where(F.col(VERDICT))


def passing_rows(spark: SparkSession, data_dir: str, spec: EntitySpec) -> DataFrame:
    """The rows of a raw table that pass silver, rounded and flagged."""
    return passing(refine(read_entity(spark, data_dir, spec), spec), spec)


def quarantined(flagged: DataFrame, spec: EntitySpec, run: RunContext) -> DataFrame:
    """Rejected rows with the reasons they failed and the run stamp."""
    _, rejected = split_routes(flagged, VERDICT)
    return rejected.withColumns(
        {"_quarentena_motivo": quarantine_reason(spec.rules), "_quarentena_ts": F.lit(run.stamp)}
    )


ROUTING_SCHEMA = T.StructType(
    [
        T.StructField("entidade", T.StringType()),
        T.StructField("passed", T.LongType()),
        T.StructField("quarantined", T.LongType()),
        T.StructField("pct_passed", T.DoubleType()),
    ]
)


def _pct(passed: int, total: int) -> float:
    # Half-up to one decimal on exact integers, as the flags-only summary computes it.
    if total == 0:
        return 0.0
    tenths = (passed * 2000 + total) // (2 * total)
    return tenths / 10


def refine_entity(
    bronze: DataFrame, spec: EntitySpec, lake: Lake, run: RunContext, periods: Sequence[int] | None = None
) -> tuple[int, int]:
    """Route one entity's bronze rows into the lake; returns (passed, quarantined).

    Two writes, two scans of the input, and no recount: row counts are observed while
    writing. Pass partitions present in the batch are replaced; the run date's
    quarantine partition is replaced even when empty; other partitions are kept. A run
    limited to ``periods`` keeps what earlier runs of the day rejected in other years.
    """
    flagged = refine(bronze, spec, run)
    passed_rows, _ = split_routes(flagged, VERDICT)
    n_pass = partition_overwrite(passed_rows, lake.silver_pass(spec.name), ("ano",))
    rejected = quarantined(flagged, spec, run)
    kept = 0
    if periods is not None:
        spark = bronze.sparkSession
        earlier = read_folder(spark, f"{lake.quarantine(spec.name)}/anomesdia={run.day}", rejected.schema)
        if earlier is not None:
            # The partition is about to be replaced, so what stays is copied out of it first.
            others = earlier.where(~F.coalesce(F.col("ano").isin(list(periods)), F.lit(False)))
            copy = fresh_dir(spark, "kept-rejects")
            kept = overwrite_partition(others, copy, "copy", "1")
            rejected = rejected.unionByName(spark.read.schema(rejected.schema).parquet(f"{copy}/copy=1"))
    n_quar = overwrite_partition(rejected, lake.quarantine(spec.name), "anomesdia", run.day) - kept
    return n_pass, n_quar


def bronze_schema(spec: EntitySpec) -> T.StructType:
    """Schema of a bronze table as stored (partition column ``ano`` included)."""
    lineage = [
        "_record_hash",
        "_ingestion_timestamp",
        "_ingestion_date",
        "_source_entity",
        "_source_file",
        "_job_name",
    ]
    return T.StructType(list(spec.schema.fields) + [T.StructField(c, T.StringType()) for c in lineage])


def silver_refine(
    spark: SparkSession,
    lake: Lake,
    run: RunContext,
    entities: Sequence[EntitySpec] = ENTITIES,
    periods: Sequence[int] | None = None,
    sources: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Refine every entity from the bronze layer (or from ``sources`` by entity name)
    and return the routing report: one row per entity with passed, quarantined and the
    pass percentage. ``periods`` limits the run to those years, read by partition
    pruning and written as those partitions only."""

    def route(spec: EntitySpec) -> tuple:
        if sources is not None and spec.name in sources:
            bronze = sources[spec.name]
            if periods is not None:
                bronze = bronze.where(F.col("ano").isin(list(periods)))
        else:
            bronze = partitioned_scan(spark, lake.bronze(spec.name), bronze_schema(spec), periods=periods)
        n_pass, n_quar = refine_entity(bronze, spec, lake, run, periods)
        return (spec.name, n_pass, n_quar, _pct(n_pass, n_pass + n_quar))

    rows = each(route, entities)
    return spark.createDataFrame(rows, ROUTING_SCHEMA)


def routing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: rows passed, rows quarantined and pass percentage, computed from the
    flags alone in one aggregation per entity and without writing anything."""
    parts = [
        routing_counts(refine(read_entity(spark, data_dir, spec), spec), VERDICT).select(
            F.lit(spec.name).alias("entidade"), "passed", "quarantined", "pct_passed"
        )
        for spec in ENTITIES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every municipal result row with its silver flags and verdict (rate and score
    rounded, repeats kept); nothing is written."""
    spec = ENTITY_BY_NAME["indicador_municipio"]
    flagged = refine(read_entity(spark, data_dir, spec), spec)
    flags = [r.flag for r in spec.rules] + [VERDICT]
    head = ["id_municipio", "ano", "serie", "rede", "taxa_alfabetizacao"]
    rest = [c for c in spec.columns if c not in head]
    return flagged.select(*head, *flags, *rest)


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the municipal results through silver into a fresh lake and return the
    quarantined rows stored under the run date, each with the rules it failed."""
    spec = ENTITY_BY_NAME["indicador_municipio"]
    lake = Lake(fresh_dir(spark, "quarantine"))
    run = RunContext("indicata-silver")
    refine_entity(read_entity(spark, data_dir, spec), spec, lake, run)
    stored = spark.read.option("basePath", lake.quarantine(spec.name)).parquet(f"{lake.quarantine(spec.name)}/anomesdia={run.day}")
    head = ["id_municipio", "ano", "serie", "rede", "taxa_alfabetizacao", "_quarentena_motivo"]
    return stored.select(*head, *[c for c in stored.columns if c not in head])


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per entity and combination of failed rules, largest first: where a
    delivery's defects concentrate. One aggregation per entity, nothing written."""
    parts = []
    for spec in ENTITIES:
        flagged = refine(read_entity(spark, data_dir, spec), spec)
        _, rejected = split_routes(flagged, VERDICT)
        parts.append(
            rejected.groupBy(quarantine_reason(spec.rules).alias("motivos"))
            .agg(F.count(F.lit(1)).alias("linhas"))
            .select(F.lit(spec.name).alias("entidade"), "motivos", "linhas")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.col("linhas").desc(), "entidade", "motivos")
