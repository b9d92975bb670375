"""The first and the newest measurement of every result, kept up to date by a stream.

Spark keeps one small state per municipality, year, grade and network between micro-batches. A
batch hands on only the keys that it changed; they are stored in a folder named by the batch's
number, so a batch that is repeated after a failure replaces itself. Earliest and latest do not
depend on the order of arrival, and a message that is sent again changes nothing.

Layout under the root::

    changes/batch=<number>/
    checkpoint/
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from indicata import literacy as L
from indicata.functions.numeric import round2
from indicata.session import fresh_dir
from indicata.sources.lake import read_folder
from indicata.streaming.ingest import file_log_stream, risk_events, sink_schema
from indicata.streaming.jobs import LOG_FILE, measurements

KEYS = list(L.INDICADOR_MUNICIPIO.key)


def _ends(first: Column, newest: Column) -> list[Column]:
    return [F.min(first).alias("primeira"), F.max(newest).alias("ultima")]


def first_and_newest(events: DataFrame) -> DataFrame:
    """Per key the earliest and the latest measurement among stored events, from a table or a stream.
    Of several at one time, the highest rate counts."""
    rate = F.col("taxa_alfabetizacao")
    first = F.struct(F.col("event_ts").alias("em"), (-rate).alias("taxa_negativa"))
    return measurements(events).groupBy(*KEYS).agg(*_ends(first, F.struct(F.col("event_ts").alias("em"), rate.alias("taxa"))))


def start_newest(messages: DataFrame, root: str) -> StreamingQuery:
    """Bring the store at ``root`` up to date with what is in the log at the start, then stop. The next
    run goes on from there.

    The state holds one row per key, however many messages there are. For more keys than fit in
    the executors' memory, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider
    before the first run.
    """

    def keep(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/changes/batch={number}")

    stream = first_and_newest(risk_events(messages)).writeStream.outputMode("update").foreachBatch(keep)
    return stream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()


def read_newest(spark: SparkSession, root: str) -> DataFrame:
    """One row per key of the store at ``root``: its first and newest measurement and the change of the
    rate between them. A store without data gives no rows."""
    schema = first_and_newest(spark.createDataFrame([], sink_schema(spark))).schema
    changes = read_folder(spark, f"{root}/changes", T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    if changes is None:
        changes = spark.createDataFrame([], schema)
    ends = changes.groupBy(*KEYS).agg(*_ends(F.col("primeira"), F.col("ultima")))
    first, newest = -F.col("primeira.taxa_negativa"), F.col("ultima.taxa")
    return ends.select(
        *KEYS,
        F.col("primeira.em").alias("primeira_em"),
        first.alias("taxa_primeira"),
        F.col("ultima.em").alias("medida_em"),
        newest.alias("taxa_medida"),
        round2(newest - first).alias("variacao"),
    )


def stream_newest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the message log as a stream and return the first and newest measurement of every
    municipality, year, grade and network, with the change between them."""
    root = fresh_dir(spark, "newest-measurements")
    start_newest(file_log_stream(spark, data_dir, LOG_FILE, max_files_per_trigger=100), root).awaitTermination()
    return read_newest(spark, root)
