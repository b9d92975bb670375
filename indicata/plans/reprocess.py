"""A second chance for quarantined municipal results.

Codes that lost their check digit or gained blanks on the way are restored, the rows are judged
again by the same rules, and those that pass move to their year's partition of the pass table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.context import RunContext
from indicata.operators.quality import row_flags, split_routes
from indicata.plans.concurrency import each
from indicata.plans.silver import VERDICT, refine_entity
from indicata.session import fresh_dir
from indicata.sources.lake import Lake, overwrite_partition, read_folder, staged
from indicata.sources.tables import read_entity

SPEC = L.INDICADOR_MUNICIPIO
REASONS = ["_quarentena_motivo", "_quarentena_ts"]


def completed_codes(passed: DataFrame) -> DataFrame:
    """``short`` (six digits) and ``full`` (seven), for the six digits that begin exactly one
    code among the rows that passed."""
    codes = passed.where(F.col("id_municipio").rlike("^[0-9]{7}$")).select("id_municipio").distinct()
    by_start = codes.groupBy(F.substring("id_municipio", 1, 6).alias("short"))
    return by_start.agg(F.min("id_municipio").alias("full"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")


def repaired(rejected: DataFrame, passed: DataFrame) -> DataFrame:
    """The rejected rows with ``id_original`` (the code as stored), their code without outer
    blanks and completed to seven digits where that is certain, and new flags and verdict."""
    trimmed = rejected.withColumns({"id_original": F.col("id_municipio"), "id_municipio": F.trim("id_municipio")})
    codes = completed_codes(passed)
    # Codes of another length match nothing, as every ``short`` has six digits.
    joined = trimmed.join(codes, trimmed["id_municipio"] == codes["short"], "left")
    fixed = joined.withColumn("id_municipio", F.coalesce("full", "id_municipio")).drop("short", "full")
    return row_flags(fixed, SPEC.rules, VERDICT)


def reprocess_quarantine(spark: SparkSession, lake: Lake, passed_before: DataFrame | None = None) -> DataFrame:
    """Repair the stored quarantine of municipal results and return the rescued rows.

    Rescued rows are appended to the pass table; files already there are not touched. Each
    quarantine day that loses rows is rewritten with the others. Codes are completed from
    ``passed_before`` (default: the pass table as it is), so that rescued rows are no evidence for
    others. Another run rescues nothing.

    The judged rows are stored first and both tables are written from that copy. Quarantine days
    are rewritten before the rescued rows are appended: a run that dies in between leaves them in
    the copy (``reprocessed-*``, ``_dq_passou`` true), never in both tables.
    """
    rejected = read_folder(spark, lake.quarantine(SPEC.name))
    passed = passed_before if passed_before is not None else read_folder(spark, lake.silver_pass(SPEC.name))
    if rejected is None:
        return spark.createDataFrame([], L.MUNICIPAL_RESULTS).withColumn("id_original", F.lit(None).cast("string"))
    if passed is None:
        passed = spark.createDataFrame([], L.MUNICIPAL_RESULTS)
    judged = staged(repaired(rejected, passed), "reprocessed")
    rescued, kept = split_routes(judged, VERDICT)
    days = [r[0] for r in rescued.select(F.col("anomesdia").cast("string")).distinct().collect()]  # one per run day
    unchanged = kept.withColumn("id_municipio", F.col("id_original")).drop("id_original")
    flags = row_flags(unchanged, SPEC.rules, VERDICT)

    def rewrite(day: str) -> int:
        rest = flags.where(F.col("anomesdia").cast("string") == day).drop("anomesdia")
        return overwrite_partition(rest, lake.quarantine(SPEC.name), "anomesdia", day)

    each(rewrite, days, workers=8)
    moved = rescued.drop("id_original", "anomesdia", *REASONS)
    moved.hint("rebalance", "ano").write.mode("append").partitionBy("ano").parquet(lake.silver_pass(SPEC.name))
    return rescued


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the municipal results through silver into a fresh lake, reprocess its quarantine
    and return the rescued rows with their code before and after."""
    lake = Lake(fresh_dir(spark, "reprocess-quarantine"))
    refine_entity(read_entity(spark, data_dir, SPEC), SPEC, lake, RunContext("indicata-silver"))
    rescued = reprocess_quarantine(spark, lake)
    head = ["id_original", "id_municipio", "ano", "serie", "rede", "taxa_alfabetizacao"]
    return rescued.select(*head, *[c for c in SPEC.columns if c not in head])
