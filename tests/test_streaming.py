import json
import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.sources.lake import Lake
from indicata.streaming.decode import classify_events, decode_messages
from indicata.streaming.ingest import LOG_SCHEMA, file_log_stream, read_sink, start_risk_sink
from indicata.streaming.publish import as_messages

BROKER = datetime(2026, 9, 10, 12, 0, tzinfo=timezone.utc)


def event(offset, rate=70.0, ts="2026-09-10T11:00:00+00:00", code="3550308"):
    body = {"id_municipio": code, "ano": 2025, "serie": 2, "rede": "3", "rede_desc": "municipal", "taxa_alfabetizacao": rate, "media_portugues": 150.0, "event_timestamp": ts, "source": "app", "extra": "x" * 3000}
    return (offset, "t", 0, code.encode(), json.dumps(body).encode(), BROKER)


def log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA).select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "topic",
        F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"), F.col("broker_ts").alias("timestamp"),
    )


def test_decode_keeps_bad_messages_and_parses_times(spark):
    # Made-up messages for the test, including deliberately truncated JSON and invalid UTF-8.
    rows = [
        event(1, ts="2026-09-10T11:00:00Z"),
        event(2, ts="2026-09-10T08:30:00-03:00"),
        event(3, ts="2026-09-10 11:15:00"),
        event(4, ts="not-a-date"),
        event(5, ts="2026-02-30T10:00:00Z"),
        event(6, rate=59.996, ts="2026-09-07T01:00:00+00:00"),
        (7, "t", 0, None, b'{"id_municipio": "3550308", "ano": 20', BROKER),
        (8, "t", 0, None, b'{"id_municipio": "35\xff"}', BROKER),
        (9, "t", 0, None, None, BROKER),
        event(10, ts="2026-09-10"),
        event(11, ts="2026-09-10T23:59:59.123456-0300"),
        (12, "t", 0, None, b'{"id_municipio": "3550308"}xx', BROKER),
        (13, "t", 0, None, b'{"id_municipio": "3550308"}{"ano": 2025}', BROKER),
        event(14, ts="10:00:00"),
    ]
    out = {r["msg_offset"]: r for r in classify_events(decode_messages(log(spark, rows))).collect()}
    assert len(out) == 14 and out[14]["event_ts"] is None and out[14]["ano"] == 2025
    assert (out[10]["day"], out[10]["hour"]) == (10, 0)
    assert (out[11]["day"], out[11]["hour"]) == (11, 2)
    assert out[1]["event_ts"] == datetime(2026, 9, 10, 11, 0) and out[1]["hour"] == 11
    assert out[2]["hour"] == 11 and out[3]["hour"] == 11
    assert out[4]["event_ts"] is None and out[5]["event_ts"] is None and out[4]["year"] is None
    assert (out[6]["taxa_alfabetizacao"], out[6]["risco_alfabetizacao"], out[6]["day"]) == (60.0, "ATENCAO", 7)
    for k in (7, 8, 9, 12, 13):
        assert out[k]["id_municipio"] is None and out[k]["taxa_alfabetizacao"] is None
        assert out[k]["risco_alfabetizacao"] == L.RISK_MISSING_STREAM


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    folder = tmp_path / "log"
    lake = Lake(str(tmp_path / "lake"))
    sink, ck = lake.stream("s"), lake.checkpoint("s")
    spark.createDataFrame([event(i) for i in range(0, 5)], LOG_SCHEMA).write.mode("append").parquet(str(folder))
    q = start_risk_sink(file_log_stream(spark, str(folder), "*.parquet"), sink, ck)
    q.awaitTermination()
    assert read_sink(spark, sink).count() == 5
    spark.createDataFrame([event(i, ts="2026-09-01T00:00:00Z") for i in range(5, 8)], LOG_SCHEMA).write.mode("append").parquet(str(folder))
    q = start_risk_sink(file_log_stream(spark, str(folder), "*.parquet"), sink, ck)
    q.awaitTermination()
    q = start_risk_sink(file_log_stream(spark, str(folder), "*.parquet"), sink, ck)
    q.awaitTermination()
    stored = read_sink(spark, sink)
    assert sorted(r["msg_offset"] for r in stored.collect()) == list(range(8))
    assert stored.where("day = 1 AND hour = 0").count() == 3


def test_publish_round_trip(spark):
    rows = [(2024, "1234567", 2, "3", float("nan"), 700.5) + (None,) * 9, (None, None, None, None, None, None) + (1.0,) * 9]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in L.MUNICIPAL_RESULTS.fields)
    df = spark.createDataFrame(rows, ddl)
    msgs = as_messages(df, "id_municipio")
    back = msgs.select("msg_key", F.from_json("msg_value", L.MUNICIPAL_RESULTS).alias("r")).select("msg_key", "r.*").collect()
    assert sorted(r["msg_key"] or "" for r in back) == ["", "1234567"]
    first = [r for r in back if r["msg_key"] == "1234567"][0]
    assert math.isnan(first["taxa_alfabetizacao"]) and first["media_portugues"] == 700.5
    assert "proporcao_aluno_nivel_0" not in [r for r in msgs.collect() if r["msg_key"]][0]["msg_value"]


def test_salted_sink_keeps_every_message_once(spark, tmp_path):
    folder = tmp_path / "log"
    lake = Lake(str(tmp_path / "lake"))
    spark.createDataFrame([event(i) for i in range(20)], LOG_SCHEMA).write.parquet(str(folder))
    q = start_risk_sink(file_log_stream(spark, str(folder), "*.parquet"), lake.stream("s"), lake.checkpoint("s"), rows_per_task=1)
    q.awaitTermination()
    assert sorted(r["msg_offset"] for r in read_sink(spark, lake.stream("s")).collect()) == list(range(20))


def test_empty_log_gives_an_empty_sink(spark, tmp_path):
    folder = tmp_path / "log"
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(str(folder))
    lake = Lake(str(tmp_path / "lake"))
    q = start_risk_sink(file_log_stream(spark, str(folder), "*.parquet"), lake.stream("s"), lake.checkpoint("s"))
    q.awaitTermination()
    assert read_sink(spark, lake.stream("s")).count() == 0
    assert read_sink(spark, str(tmp_path / "never-written")).count() == 0
