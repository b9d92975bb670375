"""Jobs over delivered CSV files: typed scans and bronze ingestion per file.

The deliveries table holds every physical line of every delivered file. A file's
entity is its base name (``indicador_municipio.csv`` holds municipal results), which
selects the fixed schema used to read it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata import literacy as L
from indicata.context import RunContext
from indicata.operators.quality import FAIL, GateFailed
from indicata.plans.bronze import bronze_frame
from indicata.plans.concurrency import each
from indicata.session import fresh_dir
from indicata.sources.delimited import (
    CSV_OPTIONS,
    clean_line,
    csv_typed_scan,
    ddl,
    file_entity,
    file_headers,
    read_csv_cells,
    unpack_files,
)
from indicata.sources.lake import Lake, partition_overwrite
from indicata.sources.tables import read_table

DELIVERIES = "csv_deliveries"
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("entidade", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("checks_passed", T.IntegerType()),
        T.StructField("fail_checks", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("written", T.BooleanType()),
    ]
)


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DELIVERIES).select("file_name", "line_no", "line")


def entity_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Lines of the files that hold ``entity``."""
    return lines.where(file_entity(F.col("file_name")) == entity)


def typed_entity(lines: DataFrame, spec: L.EntitySpec, strict: bool = False) -> DataFrame:
    return csv_typed_scan(entity_lines(lines, spec.name), spec.schema, strict)


def csv_typed_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every delivered municipal-results file, bound by position."""
    return typed_entity(delivered_lines(spark, data_dir), L.INDICADOR_MUNICIPIO)


def file_gates(lines: DataFrame) -> DataFrame:
    """Per delivered file: its entity, data rows and the violation counts of that
    entity's checks, from one scan of the lines. Each line is parsed with the schema of
    its own file's entity, and every entity's checks count only that entity's rows."""
    entity = file_entity(F.col("file_name"))
    text = clean_line(F.col("line"))
    is_data = (F.col("line_no") > 1) & (text != "")
    data = lines.select(
        "file_name",
        entity.alias("entidade"),
        is_data.alias("_data"),
        *[
            F.when(is_data & (entity == spec.name), F.from_csv(text, ddl(spec.schema), CSV_OPTIONS)).alias(f"_r_{spec.name}")
            for spec in L.ENTITIES
        ],
    )
    counts = [F.count_if("_data").alias("rows_read")]
    for spec in L.ENTITIES:
        mine = F.col("_data") & (F.col("entidade") == spec.name)
        per_check = [
            (c.violations(F.col(f"_r_{spec.name}.`{c.column}`"), mine) if c.violated() is not None else F.lit(None)).cast("long")
            for c in spec.checks
        ]
        counts.append(F.array(*per_check).cast("array<bigint>").alias(f"_v_{spec.name}"))
    return data.groupBy("file_name", "entidade").agg(*counts)


def file_report(gates: DataFrame) -> DataFrame:
    """The verdict on every file of :func:`file_gates`, scored as :func:`score_counts` does.
    A file of no known entity is listed with its rows and isn't written."""
    passed = failed = total = F.lit(None).cast("int")
    for spec in L.ENTITIES:
        ok = [F.coalesce(F.col(f"_v_{spec.name}")[i] == 0, F.lit(False)) for i in range(len(spec.checks))]
        count = lambda own: sum((c.cast("int") for c in own), F.lit(0))
        mine = F.col("entidade") == spec.name
        passed = F.when(mine, count(ok)).otherwise(passed)
        failed = F.when(mine, count([~c for c, check in zip(ok, spec.checks) if check.level == FAIL])).otherwise(failed)
        total = F.when(mine, F.lit(len(ok))).otherwise(total)
    tenths = F.floor((passed * 2000 + total) / F.nullif(2 * total, F.lit(0)))
    return gates.select(
        "file_name",
        "entidade",
        "rows_read",
        passed.alias("checks_passed"),
        failed.alias("fail_checks"),
        F.when(total == 0, 100.0).otherwise(tenths / 10).alias("score"),
        F.coalesce(failed == 0, F.lit(False)).alias("written"),
    )


def csv_bronze_ingest(
    spark: SparkSession, lines: DataFrame, lake: Lake, run: RunContext, fail_on_error: bool = True
) -> DataFrame:
    """Ingest every delivered file into bronze and report per file.

    One scan of the lines evaluates every file's checks (see :func:`file_gates`); files
    without a violated FAIL check are then written in one write per entity, with
    ``_source_file`` naming each row's file. With
    ``fail_on_error`` the run raises :class:`GateFailed` after writing and reporting
    when any file failed.
    """
    path = fresh_dir(spark, "csv-report")
    file_report(file_gates(lines)).write.parquet(path)
    report = spark.read.schema(REPORT_SCHEMA).parquet(path)

    def land(spec: L.EntitySpec) -> None:
        accepted = report.where(F.col("written") & (F.col("entidade") == spec.name)).select("file_name")
        keep = typed_entity(lines, spec).join(accepted, "file_name", "left_semi")
        partition_overwrite(_with_lineage(keep, spec, run), lake.bronze(spec.name), ("ano",))

    each(land, L.ENTITIES)
    known = F.col("entidade").isin([spec.name for spec in L.ENTITIES])
    failed = [r["file_name"] for r in report.where(~F.col("written") & known).orderBy("file_name").select("file_name").take(20)]
    if failed and fail_on_error:
        raise GateFailed(f"files with violated FAIL checks (the first 20): {', '.join(failed)}", report)
    return report


def _with_lineage(typed: DataFrame, spec: L.EntitySpec, run: RunContext) -> DataFrame:
    framed = bronze_frame(typed, spec, run, F.col("file_name"))
    return framed.drop("file_name", "line_no")


def csv_bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files into a fresh bronze layer; per-file report. The
    gate's error for failing files is turned into the returned report."""
    lake = Lake(fresh_dir(spark, "csv-bronze"))
    try:
        return csv_bronze_ingest(spark, delivered_lines(spark, data_dir), lake, RunContext("indicata-csv"))
    except GateFailed as failed:
        return failed.report


def load_csv_folder(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Load the delivered CSV files below ``folder`` and report what each one lost.

    The typed rows of an entity's files go to one bronze table, with ``source_file`` and the
    number of ``unreadable`` cells. The report has one row per file, also for files that hold
    only a header or belong to no known entity (these are not loaded): data lines, unreadable
    cells, and whether the header has the schema's names in order.
    """

    def load(spec: L.EntitySpec) -> DataFrame:
        read_csv_cells(spark, folder, spec.schema, f"{spec.name}.csv").write.mode("overwrite").parquet(lake.bronze(spec.name))
        return spark.read.schema("source_file string, unreadable int").parquet(lake.bronze(spec.name))

    loaded = reduce(DataFrame.union, each(load, L.ENTITIES))
    lost = loaded.groupBy(F.col("source_file").alias("file_name")).agg(F.sum("unreadable").alias("unreadable"))
    entity = F.regexp_extract("file_name", r"([^/]+)\.csv$", 1)
    known = F.when(entity.isin([spec.name for spec in L.ENTITIES]), entity)
    expected = F.create_map(*[F.lit(x) for spec in L.ENTITIES for x in (spec.name, ",".join(spec.columns))])
    return (
        file_headers(spark, folder)
        .withColumn("entidade", known)
        .join(lost, "file_name", "left")
        .select(
            "file_name",
            "entidade",
            F.col("data_lines").alias("linhas"),
            F.when(F.col("entidade").isNotNull(), F.coalesce("unreadable", F.lit(0))).alias("celulas_ilegiveis"),
            (F.col("header") == expected[F.col("entidade")]).alias("cabecalho_confere"),
        )
    )


def csv_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived deliveries into a folder of CSV files, load that folder by path and
    report per file its rows, the cells that typing lost and whether its header fits."""
    root = fresh_dir(spark, "csv-folder")
    unpack_files(read_table(spark, data_dir, DELIVERIES), f"{root}/files")
    return load_csv_folder(spark, f"{root}/files", Lake(f"{root}/lake"))
