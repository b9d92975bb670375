"""Decoding and classifying measurement messages.

A message log has the columns a Kafka source produces (``key, value, topic,
partition, offset, timestamp``). The value is UTF-8 JSON describing one measurement.
Decoding never drops a message: a NULL, non-UTF-8 or malformed value yields a row
whose event fields are all NULL, and an unreadable event time yields a NULL
``event_ts`` (and so the NULL time partition). All steps are per-row column
expressions, so they run unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata import literacy as L
from indicata.functions.codes import risk_band
from indicata.functions.numeric import round2

EVENT_FIELDS = T.StructType(
    [
        T.StructField("id_municipio", T.StringType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("serie", T.IntegerType()),
        T.StructField("rede", T.StringType()),
        T.StructField("rede_desc", T.StringType()),
        T.StructField("taxa_alfabetizacao", T.DoubleType()),
        T.StructField("media_portugues", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in L.LEVELS],
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_FIELDS.fields]

# An ISO-8601 clock time followed by its offset: "Z", "+hh:mm", "+hhmm" or "+hh".
_HAS_OFFSET = r"(?i)[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?\s*(z|[+-][0-9]{2}(:?[0-9]{2})?)$"
# A bare clock time would otherwise be read as today's.
_HAS_DATE = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"
# A calendar date without a time of day (midnight UTC).
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def value_text(value: Column) -> Column:
    """The message value as text, or NULL when it is NULL or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def raw_text(value: Column) -> Column:
    """The message value as text with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed event row per message: ``msg_offset``, ``kafka_timestamp`` (broker
    time) and the event fields, plus the message columns named in ``keep``. Extra JSON
    fields are ignored, missing ones are NULL. The message key is dropped: the payload
    carries the municipality."""
    # Read as a list of one object, so text after the object makes the value malformed.
    listed = F.concat(F.lit("["), value_text(F.col("value")), F.lit("]"))
    events = F.from_json(listed, T.ArrayType(EVENT_FIELDS), {"mode": "PERMISSIVE"})
    # A generated row is computed once; as a plain column, later filters and projections
    # would each repeat the parse.
    parsed = messages.select("*", F.explode_outer(F.array(events)).alias("_events"))
    event = F.when(F.size("_events") == 1, F.col("_events")[0])
    return parsed.select(
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        *[event[c].alias(c) for c in EVENT_COLUMNS],
        *keep,
    )


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp: an explicit offset is honoured, text without one is
    read as UTC, and unparsable text (an impossible date, a time without a date) gives NULL."""
    as_utc = (
        F.when(text.rlike(_HAS_OFFSET), text)
        .when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(_HAS_DATE), F.try_to_timestamp(as_utc))


def utc_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day and hour of a timestamp in UTC, whatever the session time zone:
    computed from microseconds since the epoch, not from local wall-clock time."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("int")
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    hour = F.floor(F.pmod(micros, F.lit(_DAY_MICROS)) / F.lit(_HOUR_MICROS)).cast("int")
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date), "hour": hour}


def classify_events(events: DataFrame) -> DataFrame:
    """Add ``event_ts``, the rounded rate and score, the risk class of the rounded rate
    (a missing rate is ``NORMAL``, as the stream has always reported it) and the UTC
    time parts used as partitions. 59.996 rounds to 60.0 and is ``ATENCAO``."""
    ts = parse_event_time(F.col("event_timestamp"))
    out = events.withColumns(
        {
            "taxa_alfabetizacao": round2("taxa_alfabetizacao"),
            "media_portugues": round2("media_portugues"),
            "event_ts": ts,
        }
    )
    out = out.withColumn(
        "risco_alfabetizacao",
        risk_band("taxa_alfabetizacao", L.RISK_CUTS, L.RISK_LABELS, L.RISK_MISSING_STREAM),
    )
    return out.withColumns(utc_parts(F.col("event_ts")))


def has_no_fields(events: DataFrame) -> Column:
    """True when every event field is NULL (the payload could not be read)."""
    cond = F.lit(True)
    for c in EVENT_COLUMNS:
        cond = cond & F.col(c).isNull()
    return cond
