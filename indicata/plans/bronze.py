"""Bronze layer: land raw entities with a key hash, lineage and a table-level gate.

Per entity: one aggregation evaluates every declared check (and counts the rows), then
one write lands the rows partitioned by year, replacing only the years present. That is
two passes over the input, however many checks there are. The gates of all entities
run as one job, and the entity writes are submitted concurrently. An entity with a violated
FAIL-level check is not written; after all entities are reported the run fails, unless
the caller asks for report-only mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.context import RunContext
from indicata.functions.hashing import record_hash
from indicata.literacy import ENTITIES, EntitySpec
from indicata.operators.quality import GateFailed, score_counts, violation_counts
from indicata.operators.transforms import lineage_stamp
from indicata.plans.concurrency import each
from indicata.sources.lake import Lake, partition_overwrite
from indicata.sources.tables import read_entity

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("entidade", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("checks_passed", T.IntegerType()),
        T.StructField("fail_checks", T.IntegerType()),
        T.StructField("warn_checks", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("written", T.BooleanType()),
    ]
)


def bronze_frame(raw: DataFrame, spec: EntitySpec, run: RunContext, source_file: Column | None = None) -> DataFrame:
    """Raw rows plus ``_record_hash`` (MD5 of the business key, NULL parts skipped) and
    the lineage columns. ``source_file`` defaults to the entity's table name."""
    source = source_file if source_file is not None else F.lit(spec.table)
    hashed = raw.withColumn("_record_hash", record_hash(spec.key))
    return lineage_stamp(
        hashed,
        {
            "_ingestion_timestamp": run.stamp,
            "_ingestion_date": run.date,
            "_source_entity": spec.name,
            "_source_file": source,
            "_job_name": run.job_name,
        },
    )


def violation_table(sources: Mapping[str, DataFrame], entities: Sequence[EntitySpec]) -> dict[str, tuple[int, list]]:
    """Row count and per-check violation counts of every entity from one Spark job:
    each entity's checks are a single aggregation over its rows, and the one-row
    results are unioned and collected once."""
    parts = [
        violation_counts(sources[spec.name], spec.checks).select(F.lit(spec.name).alias("entidade"), "*")
        for spec in entities
    ]
    rows = reduce(DataFrame.unionByName, parts).collect()
    return {r["entidade"]: (r["rows_read"], list(r["violacoes"])) for r in rows}


def gates(sources: Mapping[str, DataFrame], entities: Sequence[EntitySpec]) -> dict[str, dict]:
    """Every entity's gate verdict, scored on the driver from the collected counts."""
    counts = violation_table(sources, entities)
    return {spec.name: score_counts(*counts[spec.name], spec.checks) for spec in entities}


def bronze_ingest(
    spark: SparkSession,
    lake: Lake,
    run: RunContext,
    sources: Mapping[str, DataFrame],
    entities: Sequence[EntitySpec] = ENTITIES,
    fail_on_error: bool = True,
) -> DataFrame:
    """Gate and land each entity; returns one report row per entity.

    ``sources`` maps entity names to their raw rows. With ``fail_on_error`` a violated
    FAIL check raises :class:`GateFailed` after every entity has been processed and the
    report is built (entities that passed are already written); otherwise the gate only
    reports and every entity is written.
    """
    summaries = gates(sources, entities)

    def land(spec: EntitySpec) -> tuple:
        s = summaries[spec.name]
        ok = s["fail_checks"] == 0
        if ok or not fail_on_error:
            partition_overwrite(bronze_frame(sources[spec.name], spec, run), lake.bronze(spec.name), ("ano",))
        return (spec.name, s["rows_read"], s["checks_passed"], s["fail_checks"], s["warn_checks"], s["score"], ok)

    rows = each(land, entities)
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    failed = [r[0] for r in rows if r[3] > 0]
    if failed and fail_on_error:
        raise GateFailed(f"FAIL-level checks violated in: {', '.join(failed)}", report)
    return report


def raw_sources(spark: SparkSession, data_dir: str, entities: Sequence[EntitySpec] = ENTITIES) -> dict[str, DataFrame]:
    """Each entity's raw rows read from ``<data_dir>/<table>.parquet`` with its schema."""
    return {spec.name: read_entity(spark, data_dir, spec) for spec in entities}
