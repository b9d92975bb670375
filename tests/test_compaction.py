import shutil

from pyspark.sql import functions as F

from indicata.streaming.compaction import compact_batches, hour_files, read_batch_store, start_batch_store
from indicata.streaming.ingest import LOG_SCHEMA, file_log_stream, risk_events
from tests.test_streaming import event, log


def messages(first, last):
    """Made-up messages for the test: two of three in one hour, some without a readable time."""
    times = ["2026-09-10T11:00:00Z", "2026-09-10T11:30:00Z", "not-a-date", "2026-09-11T05:00:00Z", "2026-09-10T11:59:00Z"]
    return [event(i, rate=float(i), ts=times[i % 5]) for i in range(first, last)]


def add_and_run(spark, folder, root, rows):
    if rows:
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    start_batch_store(file_log_stream(spark, folder), root).awaitTermination()


def rows_of(df):
    return sorted(map(str, df.collect()))


def files_of(spark, root):
    return {tuple(r)[:4]: (r["rows"], r["files"]) for r in hour_files(spark, root).collect()}


def test_compaction_changes_no_row_and_the_stream_goes_on(spark, tmp_path):
    folder, root = str(tmp_path / "log"), str(tmp_path / "store")
    assert compact_batches(spark, root) == -1 and read_batch_store(spark, root).count() == 0
    everything = messages(0, 60)
    for start in (0, 10, 20):
        add_and_run(spark, folder, root, everything[start : start + 10])
    before, sizes = rows_of(read_batch_store(spark, root)), files_of(spark, root)
    assert before == rows_of(risk_events(log(spark, everything[:30])))
    assert sizes[2026, 9, 10, 11] == (18, 3) and sizes[None, None, None, None] == (6, 3)
    assert compact_batches(spark, root) == 2
    assert rows_of(read_batch_store(spark, root)) == before
    assert {k: v[1] for k, v in files_of(spark, root).items()} == dict.fromkeys(sizes, 1)
    add_and_run(spark, folder, root, [])
    assert rows_of(read_batch_store(spark, root)) == before
    add_and_run(spark, folder, root, everything[30:])
    whole = rows_of(risk_events(log(spark, everything)))
    assert rows_of(read_batch_store(spark, root)) == whole
    # A compaction that died before it was recorded is repeated without adding rows.
    saved = str(tmp_path / "saved")
    shutil.copytree(f"{root}/folded_until", saved)
    compact_batches(spark, root)
    spark.read.parquet(saved).write.mode("overwrite").parquet(f"{root}/folded_until")
    assert rows_of(read_batch_store(spark, root)) == whole
    compact_batches(spark, root)
    assert rows_of(read_batch_store(spark, root)) == whole
    assert compact_batches(spark, root) == spark.read.parquet(f"{root}/folded_until").agg(F.max("batch")).first()[0]


def test_an_hour_with_much_data_keeps_several_files_but_never_more_than_before(spark, tmp_path):
    folder, root = str(tmp_path / "log"), str(tmp_path / "store")
    for start in (0, 100, 200):
        add_and_run(spark, folder, root, messages(start, start + 100))
    before = files_of(spark, root)
    # Otherwise Spark would give so little data to one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        compact_batches(spark, root, file_bytes=100)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    after = files_of(spark, root)
    assert {k: v[0] for k, v in after.items()} == {k: v[0] for k, v in before.items()}
    assert all(after[k][1] <= before[k][1] for k in before)
    assert max(files for _, files in after.values()) > 1
