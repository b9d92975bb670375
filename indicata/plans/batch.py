"""Lake jobs: bronze, silver and gold runs, their reports, rerun checks and catalog
registration.

Every job takes ``(spark, data_dir)``, builds its lake in a fresh folder under the
shared checkpoint location (so concurrent jobs never overwrite each other's files) and
returns a small report or a read-back of what it stored. Layer functions with explicit
lakes, run contexts and sources live in :mod:`bronze`, :mod:`silver` and :mod:`gold`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.context import RunContext
from indicata.operators.aggregates import table_counts
from indicata.operators.quality import PASS, GateFailed, score_counts
from indicata.operators.snapshot import folder_fingerprint, partition_counts, partition_fingerprint, snapshot_diff
from indicata.plans.bronze import bronze_ingest, gates, raw_sources, violation_table
from indicata.plans.gold import gold_publish, pass_schema, published_view_schemas
from indicata.plans.silver import routing_summary, silver_refine
from indicata.session import fresh_dir
from indicata.sources.lake import Lake, catalog_register, partition_count, partitioned_scan, read_folder
from indicata.sources.tables import read_entity
from indicata.streaming.ingest import PARTITIONS, sink_schema
from indicata.streaming.jobs import DATABASE, LOG_FILE, ingest_log

JOB = "indicata-batch"


def new_lake(spark: SparkSession, label: str) -> Lake:
    return Lake(fresh_dir(spark, label))


def land_bronze(spark: SparkSession, data_dir: str, lake: Lake, run: RunContext, strict: bool) -> DataFrame:
    """Bronze for the five entities of ``data_dir``; ``strict`` enforces the gate."""
    return bronze_ingest(spark, lake, run, raw_sources(spark, data_dir), fail_on_error=strict)


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the five raw entities in a year-partitioned bronze layer behind the quality
    gate and report per entity: rows read, checks passed, violated FAIL checks, score
    and whether it was written. Entities with a violated FAIL check are not written;
    the gate's error is turned into the returned report."""
    lake = new_lake(spark, "bronze")
    try:
        report = land_bronze(spark, data_dir, lake, RunContext(JOB), strict=True)
    except GateFailed as failed:
        report = failed.report
    return report.select("entidade", "rows_read", "checks_passed", "fail_checks", "score", "written")


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check of every raw entity with its violations, status and the
    entity's score. One Spark job: a single aggregation per entity."""
    sources = raw_sources(spark, data_dir)
    counts = violation_table(sources, L.ENTITIES)
    rows = []
    for spec in L.ENTITIES:
        rows_read, violations = counts[spec.name]
        score = score_counts(rows_read, violations, spec.checks)["score"]
        for i, (check, v) in enumerate(zip(spec.checks, violations), start=1):
            status = PASS if v == 0 else check.level
            rows.append((spec.name, i, check.kind, check.column, v, status, score))
    schema = "entidade string, check_no int, tipo string, coluna string, violacoes bigint, status string, score double"
    return spark.createDataFrame(rows, schema)


def silver_refine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land bronze (gate in report-only mode so every row arrives), then route every
    bronze row into year-partitioned pass tables and the run date's quarantine."""
    lake = new_lake(spark, "silver")
    run = RunContext(JOB)
    land_bronze(spark, data_dir, lake, run, strict=False)
    return silver_refine(spark, lake, run)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per raw entity: table-level gate result beside row-level routing."""
    verdicts = gates(raw_sources(spark, data_dir), L.ENTITIES)
    gate = spark.createDataFrame(
        [
            (name, v["rows_read"], v["score"], v["fail_checks"], v["warn_checks"])
            for name, v in verdicts.items()
        ],
        "entidade string, linhas bigint, score double, fail_checks int, warn_checks int",
    )
    return gate.join(routing_summary(spark, data_dir), ["entidade"], "left")


def _silver_lake(spark: SparkSession, data_dir: str, label: str) -> tuple[Lake, RunContext]:
    lake = new_lake(spark, label)
    run = RunContext(JOB)
    land_bronze(spark, data_dir, lake, run, strict=False)
    silver_refine(spark, lake, run)
    return lake, run


def partition_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored per year partition of each silver pass table after a silver run."""
    lake, _ = _silver_lake(spark, data_dir, "partition-counts")
    parts = [
        partition_counts(partitioned_scan(spark, lake.silver_pass(spec.name), pass_schema(spec)), ["ano"]).select(
            F.lit(spec.name).alias("entidade"), "ano", "linhas"
        )
        for spec in L.ENTITIES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def municipal_pass_fingerprint(spark: SparkSession, lake: Lake) -> DataFrame:
    """Fingerprint per year partition of the stored municipal pass table."""
    spec = L.INDICADOR_MUNICIPIO
    stored = partitioned_scan(spark, lake.silver_pass(spec.name), pass_schema(spec))
    return partition_fingerprint(stored, ["ano"], L.VOLATILE_COLUMNS)


def partition_fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of the silver municipal pass table: row count and content digest."""
    spec, lake, run = L.INDICADOR_MUNICIPIO, new_lake(spark, "fingerprint"), RunContext(JOB)
    bronze_ingest(spark, lake, run, {spec.name: read_entity(spark, data_dir, spec)}, entities=[spec], fail_on_error=False)
    silver_refine(spark, lake, run, entities=[spec])
    return municipal_pass_fingerprint(spark, lake)


def gold_lake(spark: SparkSession, data_dir: str, label: str) -> tuple[Lake, RunContext, DataFrame]:
    lake, run = _silver_lake(spark, data_dir, label)
    return lake, run, gold_publish(spark, lake, run)


def gold_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, stamp and write the four gold views from the stored silver layer and
    report their row counts."""
    _, _, counts = gold_lake(spark, data_dir, "gold")
    return counts


def gold_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored in each published gold view, read back from its folder."""
    lake, _, _ = gold_lake(spark, data_dir, "gold-counts")
    empty = spark.createDataFrame([], "ano int")
    stored = {v: read_folder(spark, lake.gold(v)) for v in L.GOLD_VIEWS}
    return table_counts({v: df if df is not None else empty for v, df in stored.items()}, "visao")


def batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and gold in order for one run date; rows per layer and entity or
    view. The bronze gate reports only, so every entity reaches silver."""
    lake = new_lake(spark, "batch")
    run = RunContext(JOB)
    bronze = land_bronze(spark, data_dir, lake, run, strict=False).collect()
    silver = silver_refine(spark, lake, run).collect()
    gold = gold_publish(spark, lake, run).collect()
    rows = [("bronze", r["entidade"], r["rows_read"]) for r in bronze]
    rows += [("silver_pass", r["entidade"], r["passed"]) for r in silver]
    rows += [("silver_quarantine", r["entidade"], r["quarantined"]) for r in silver]
    rows += [("gold", r["visao"], r["linhas"]) for r in gold]
    return spark.createDataFrame(rows, "camada string, nome string, linhas bigint")


def _layer_tables(lake: Lake, layer: str) -> tuple[dict[str, str], dict[str, list[str]]]:
    if layer == "bronze":
        tables = {s.name: lake.bronze(s.name) for s in L.ENTITIES}
        by = {s.name: ["ano"] for s in L.ENTITIES}
    elif layer == "silver":
        tables = {f"pass/{s.name}": lake.silver_pass(s.name) for s in L.ENTITIES}
        tables.update({f"quarentena/{s.name}": lake.quarantine(s.name) for s in L.ENTITIES})
        by = {k: (["anomesdia"] if k.startswith("quarentena/") else ["ano"]) for k in tables}
    else:
        tables = {v: lake.gold(v) for v in L.GOLD_VIEWS}
        by = {v: ["ano"] for v in L.GOLD_VIEWS}
    return tables, by


def rerun_check(spark: SparkSession, lake: Lake, layer: str, run_layer: Callable[[RunContext], object], run: RunContext) -> DataFrame:
    """Run a layer twice with fresh clocks and compare every partition directory.

    The first fingerprint is written to the lake before the rerun replaces any file,
    so the comparison reads a materialised snapshot rather than re-deriving it from
    files that have changed underneath.
    """
    tables, by = _layer_tables(lake, layer)
    run_layer(run)
    first_path = f"{lake.root}/_snapshots/{layer}-1"
    folder_fingerprint(spark, tables, by, L.VOLATILE_COLUMNS).write.mode("overwrite").parquet(first_path)
    run_layer(run.later())
    second = folder_fingerprint(spark, tables, by, L.VOLATILE_COLUMNS)
    return snapshot_diff(spark.read.parquet(first_path), second, "_exec1", "_exec2")


def bronze_rerun_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze twice on the same input; every partition must be identical."""
    lake = new_lake(spark, "bronze-rerun")
    return rerun_check(
        spark, lake, "bronze", lambda run: land_bronze(spark, data_dir, lake, run, strict=False), RunContext(JOB)
    )


def silver_rerun_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver twice over one bronze layer; every partition must be identical."""
    lake = new_lake(spark, "silver-rerun")
    run = RunContext(JOB)
    land_bronze(spark, data_dir, lake, run, strict=False)
    return rerun_check(spark, lake, "silver", lambda r: silver_refine(spark, lake, r), run)


def gold_rerun_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold twice over one silver layer; every partition must be identical."""
    lake, run = _silver_lake(spark, data_dir, "gold-rerun")
    return rerun_check(spark, lake, "gold", lambda r: gold_publish(spark, lake, r), run)


def catalog_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold and ingest the stream, register the four views and the stream
    output as external SQL tables, and report partitions and rows the catalog sees."""
    lake, run, _ = gold_lake(spark, data_dir, "catalog")
    ingest_log(spark, data_dir, lake, LOG_FILE)
    views = published_view_schemas(spark, lake, run)
    folders = {v: (lake.gold(v), views[v], ["ano"]) for v in L.GOLD_VIEWS}
    folders[L.STREAM_TABLE] = (lake.stream(L.STREAM_TABLE), sink_schema(spark), list(PARTITIONS))
    rows = []
    for name, (path, schema, by) in folders.items():
        qualified = catalog_register(spark, DATABASE, name, path, schema, by)
        rows.append((name, partition_count(spark, qualified), spark.sql(f"SELECT count(*) FROM {qualified}").first()[0]))
    return spark.createDataFrame(rows, "tabela string, partitions bigint, linhas bigint")
