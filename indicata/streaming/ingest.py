"""Structured Streaming ingestion of the measurement message log.

Sources produce Kafka's columns (``key, value, topic, partition, offset, timestamp``):
``kafka_log_stream`` reads a topic from its earliest offset, and ``file_log_stream``
reads a folder of Parquet files holding an exported log, which is how the log is
delivered offline. The sink appends Parquet partitioned by event hour
(year/month/day/hour) with a checkpoint, so a stop and restart neither loses nor
repeats a message; readers of the sink folder see only committed files because Spark
reads it through the sink's metadata log. The stream is stateless: no watermark or
aggregation, and a late event simply lands in its own (older) hour partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from indicata.streaming.decode import classify_events, decode_messages
from indicata.sources.tables import table_path

LOG_TABLE = "stream_messages"
PARTITIONS = ("year", "month", "day", "hour")

# An exported log stores Kafka's record fields under these names.
_LOG_RENAMES = {
    "msg_key": "key",
    "msg_value": "value",
    "topic": "topic",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "broker_ts": "timestamp",
}
LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)


def _as_kafka(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in _LOG_RENAMES.items()])


def file_log(spark: SparkSession, data_dir: str, table: str = LOG_TABLE) -> DataFrame:
    """The exported log as a batch DataFrame with Kafka's column names."""
    return _as_kafka(spark.read.schema(LOG_SCHEMA).parquet(table_path(data_dir, table)))


def file_log_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of exported log files as a stream, read from the earliest file on a new
    checkpoint. ``pattern`` keeps only file names matching that glob (for a log stored
    as one file beside other tables)."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_kafka(reader.parquet(folder))


def kafka_log_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic from its earliest offset. Needs the Kafka connector on the classpath.
    ``fail_on_data_loss`` is off by default: offsets aged out by retention are skipped.
    ``max_offsets_per_trigger`` bounds each micro-batch, so a large backlog is consumed
    in several batches of known size."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def risk_events(messages: DataFrame) -> DataFrame:
    """Decoded, classified events in output column order."""
    ev = classify_events(decode_messages(messages))
    head = [
        "msg_offset",
        "kafka_timestamp",
        "id_municipio",
        "ano",
        "serie",
        "rede",
        "rede_desc",
        "taxa_alfabetizacao",
        "media_portugues",
    ]
    rest = [c for c in ev.columns if c not in head and c not in PARTITIONS]
    return ev.select(*head, *rest, *PARTITIONS)


def start_risk_sink(
    messages: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    rows_per_task: int = 100_000,
) -> StreamingQuery:
    """Start the classify-and-append query. With ``available_now`` it consumes what is
    in the log when it starts and then stops on its own; otherwise it runs until stopped.

    Events are hashed by their hour partition before the sink, so each micro-batch
    writes one file per hour present (not one per input partition and hour). The work
    of one hour is bounded by the micro-batch size (``maxOffsetsPerTrigger`` or
    ``maxFilesPerTrigger`` on the source). An hour, the NULL hour included, is split by
    runs of ``rows_per_task`` offsets, so one that dominates a batch is written by many
    tasks while small batches keep few files. Adaptive skew handling does not apply to
    streaming batches."""
    keys = [*(F.col(c) for c in PARTITIONS), F.floor(F.col("msg_offset") / rows_per_task)]
    events = risk_events(messages).repartition(*keys)
    writer = (
        events.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*PARTITIONS)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink_path)


def sink_schema(spark: SparkSession) -> T.StructType:
    """Schema of the rows the ingest stream stores (partition columns last)."""
    return risk_events(_as_kafka(spark.createDataFrame([], LOG_SCHEMA))).schema


def read_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """Committed rows of the sink, read through its metadata log. The schema is given,
    so a sink that has committed nothing yet (or was never created, for an empty log)
    reads as empty."""
    schema = sink_schema(spark)
    try:
        return spark.read.schema(schema).parquet(sink_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
