"""Publishing a table's rows as keyed JSON messages.

Each row becomes one message: the key is the unit code and the value a JSON object
with every present column under its own name (NULL fields omitted). Parsing the value
with the table's schema gives the row back. The messages can go to a Kafka topic or to
a folder of message files with the same ``key, value`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, key: str) -> DataFrame:
    """``msg_key`` (the key column as text) and ``msg_value`` (the row as JSON)."""
    return df.select(
        F.col(key).cast("string").alias("msg_key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("msg_value"),
    )


def write_message_files(messages: DataFrame, path: str) -> None:
    """Append the messages to a folder of Parquet message files."""
    messages.write.mode("append").parquet(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send the messages to a Kafka topic (needs the Kafka connector)."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
