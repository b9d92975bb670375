"""Stream output that can be compacted while its stream lives on.

Every micro-batch is stored in a folder named by its number, so a batch that is repeated after
a failure replaces itself. Compaction folds finished batches into one table with few files per
event hour and then records up to which batch it got. Readers take the folded table up to that
batch and the later batches beside it: they see the same rows before, during and after a
compaction, and a stopped compaction is repeated without adding a row twice.

Layout under the store's root::

    batches/batch=<number>/year=/month=/day=/hour=/
    folded/year=/month=/day=/hour=/
    folded_until/                  one row per compaction
    checkpoint/
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from indicata.sources.lake import read_folder
from indicata.streaming.ingest import PARTITIONS, risk_events, sink_schema

FILE_BYTES = 128 << 20


def start_batch_store(messages: DataFrame, root: str, rows_per_task: int = 100_000) -> StreamingQuery:
    """Classify the messages and append them to the store at ``root``; stops once everything that
    is in the log at the start has been consumed. The next run goes on from there."""

    def keep(batch: DataFrame, number: int) -> None:
        spread = [*PARTITIONS, F.floor(F.col("msg_offset") / rows_per_task)]
        rows = risk_events(batch).repartition(*spread)
        rows.write.mode("overwrite").partitionBy(*PARTITIONS).parquet(f"{root}/batches/batch={number}")

    stream = messages.writeStream.foreachBatch(keep).option("checkpointLocation", f"{root}/checkpoint")
    return stream.trigger(availableNow=True).start()


def _stored_schema(spark: SparkSession) -> T.StructType:
    return T.StructType([*sink_schema(spark).fields, T.StructField("batch", T.LongType())])


def _visible(spark: SparkSession, root: str) -> list[DataFrame]:
    """The rows readers see: the folded table, then the batches that came later."""
    until = read_folder(spark, f"{root}/folded_until", T.StructType([T.StructField("batch", T.LongType())]))
    last = -1 if until is None else until.agg(F.max("batch")).first()[0]
    schema = _stored_schema(spark)
    folded, batches = (read_folder(spark, f"{root}/{part}", schema) for part in ("folded", "batches"))
    return [
        *([folded.where(F.col("batch") <= last)] if folded is not None else []),
        *([batches.where(F.col("batch") > last)] if batches is not None else []),
    ]


def read_batch_store(spark: SparkSession, root: str) -> DataFrame:
    """All stored events, in the columns of the ingest stream's sink."""
    schema = sink_schema(spark)
    parts = [p.select(schema.fieldNames()) for p in _visible(spark, root)]
    return reduce(DataFrame.union, parts, spark.createDataFrame([], schema))


def hour_files(spark: SparkSession, root: str) -> DataFrame:
    """Per event hour the rows, data files and bytes that readers of the store open."""
    files = [p.select(*PARTITIONS, F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")) for p in _visible(spark, root)]
    empty = spark.createDataFrame([], "year int, month int, day int, hour int, f string, s long")
    per_file = reduce(DataFrame.union, files, empty).groupBy(*PARTITIONS, "f", "s").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(*PARTITIONS).agg(F.sum("n").alias("rows"), F.count("f").alias("files"), F.sum("s").alias("bytes"))


def _same_hour(a: DataFrame, b: DataFrame) -> Column:
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in PARTITIONS])


def _is_finished(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def compact_batches(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> int:
    """Fold the finished batches of the store at ``root`` and return the last one's number (-1
    if there is none).

    Only hours that got new rows are rewritten. An hour ends in about one file per
    ``file_bytes`` and never in more files than before; one that holds much of the data is written by
    as many tasks. The folders of folded batches are not read any more; delete them when no
    reader that started earlier is left.
    """
    parts = _visible(spark, root)
    batches = read_folder(spark, f"{root}/batches", _stored_schema(spark))
    last = None if batches is None else batches.agg(F.max("batch")).first()[0]
    if last is None:
        return -1
    if not _is_finished(spark, f"{root}/batches/batch={last}"):
        last -= 1  # it was being written when its run died; the next run repeats it
    fresh = parts[-1].where(F.col("batch") <= last)
    month = F.coalesce(F.col("year") * 12 + F.col("month"), F.lit(-1))
    months = [r[0] for r in fresh.select(month).distinct().collect()]
    touched = fresh.select(*PARTITIONS).distinct()
    columns = _stored_schema(spark).fieldNames()
    rows = fresh.select(columns)
    if len(parts) > 1:
        # The months prune folders before any file is opened, the join then picks the hours.
        old = parts[0].where(month.isin(months))
        rows = rows.union(old.join(touched, _same_hour(old, touched), "left_semi").select(columns))
    wanted = F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes))
    sizes = hour_files(spark, root).select(*PARTITIONS, F.least("files", wanted).alias("_slices"))
    sized = rows.join(sizes, _same_hour(rows, sizes), "left").select(*[rows[c] for c in columns], "_slices")
    slice_no = F.pmod(F.xxhash64("msg_offset"), F.coalesce("_slices", F.lit(1)))
    (
        sized.repartition(*PARTITIONS, slice_no)
        .drop("_slices")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(f"{root}/folded")
    )
    spark.createDataFrame([(last,)], "batch long").coalesce(1).write.mode("append").parquet(f"{root}/folded_until")
    return last
