"""The current table of municipal results, kept up to date by successive deliveries.

The table holds one row per business key: the values of the newest delivered row, the file
and line they came from, and how many files delivered the key. Deliveries are applied in
ascending order of their file names. A delivery adds new keys, replaces those it holds and
leaves all others alone; only the year partitions it touches are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata import literacy as L
from indicata.plans.deliveries import DELIVERIES
from indicata.plans.silver import passing, refine
from indicata.session import fresh_dir
from indicata.sources.delimited import csv_typed_scan
from indicata.sources.lake import partition_overwrite, partitioned_scan, read_folder, staged
from indicata.sources.tables import read_table

SPEC = L.INDICADOR_MUNICIPIO
KEYS = list(SPEC.key)
VALUES = [c for c in SPEC.columns if c not in KEYS]
TABLE_SCHEMA = T.StructType(
    [
        *SPEC.schema.fields,
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("entregas", T.LongType()),
    ]
)


def municipal_lines(lines: DataFrame) -> DataFrame:
    """Lines of the files that deliver municipal results, in whatever folder."""
    return lines.where(F.col("file_name").rlike(rf"(^|/){SPEC.name}\.csv$"))


def newest_delivered(lines: DataFrame) -> DataFrame:
    """Per key and file the last delivered row that passes the quality rules. A key repeated
    within a file is reduced inside each task before the shuffle."""
    typed = csv_typed_scan(municipal_lines(lines), SPEC.schema, keep=["line_id"])
    rows = passing(refine(typed, SPEC), SPEC)
    last = F.max(F.struct("line_no", "line_id", *VALUES)).alias("last")
    return rows.groupBy(*KEYS, "file_name").agg(last).select(*KEYS, "file_name", "last.line_no", *[f"last.{c}" for c in VALUES])


def apply_deliveries(spark: SparkSession, lines: DataFrame, path: str) -> int:
    """Merge the deliveries in ``lines`` into the table stored at ``path`` (created if it is
    missing) and return the number of rows written to the years they touch.

    A file older than the one a stored row came from is taken as applied already. The same file
    again replaces its own rows but counts once, so repeating a delivery changes nothing.
    """
    delivered = staged(newest_delivered(lines), "delivered")
    years = [r["ano"] for r in delivered.select("ano").distinct().collect()]  # at most one per valid year
    new = delivered.select("*", F.lit(1).cast("long").alias("entregas"), F.lit(True).alias("_new"))
    if read_folder(spark, path, TABLE_SCHEMA) is not None:
        stored = partitioned_scan(spark, path, TABLE_SCHEMA, periods=years)
        new = new.unionByName(stored.select("*", F.lit(False).alias("_new")))
    per_key = Window.partitionBy(*KEYS)
    applied = F.max(F.when(~F.col("_new"), F.col("file_name"))).over(per_key)
    open_rows = new.withColumn("_applied", applied).where(
        ~F.col("_new") | F.col("_applied").isNull() | (F.col("file_name") >= F.col("_applied"))
    )
    counts = F.when(F.col("_new") & F.col("file_name").eqNullSafe(F.col("_applied")), 0).otherwise(F.col("entregas"))
    best = F.max(F.struct("file_name", "_new", "line_no", *VALUES)).alias("best")
    merged = open_rows.groupBy(*KEYS).agg(best, F.sum(counts).alias("entregas"))
    columns = [f"best.{c}" for c in (*VALUES, "file_name", "line_no")]
    return partition_overwrite(merged.select(*KEYS, *columns, "entregas"), path, ("ano",))


def delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivered files of municipal results in order and return the current table.

    All files but the newest are applied at once, as a backlog; the newest is then merged into
    the stored table by itself.
    """
    lines = read_table(spark, data_dir, DELIVERIES)
    path = f"{fresh_dir(spark, 'current-results')}/table"
    newest = municipal_lines(lines).agg(F.max("file_name")).first()[0]
    is_newest = F.col("file_name") == F.lit(newest)
    apply_deliveries(spark, lines.where(~is_newest), path)
    apply_deliveries(spark, lines.where(is_newest), path)
    stored = read_folder(spark, path, TABLE_SCHEMA)
    table = stored if stored is not None else spark.createDataFrame([], TABLE_SCHEMA)
    return table.select(*KEYS, "taxa_alfabetizacao", "media_portugues", "file_name", "line_no", "entregas")
