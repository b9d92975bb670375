import random

from indicata.streaming.ingest import LOG_SCHEMA, file_log_stream
from indicata.streaming.newest import read_newest, start_newest
from tests.test_streaming import event


def run(spark, folder, root, rows):
    if rows:
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    start_newest(file_log_stream(spark, folder), root).awaitTermination()


def by_code(spark, root):
    rows = read_newest(spark, root).collect()
    got = {r["id_municipio"]: (r["primeira_em"].hour, r["taxa_primeira"], r["medida_em"].hour, r["taxa_medida"], r["variacao"]) for r in rows}
    assert len(got) == len(rows)
    return got


def test_first_and_newest_hold_across_runs_late_and_repeated_messages(spark, tmp_path):
    """Made-up measurements: some arrive late, some twice, some at one time, some unfit."""
    folder, root = str(tmp_path / "log"), str(tmp_path / "store")
    assert read_newest(spark, root).count() == 0
    at = lambda hour: f"2026-09-10T{hour:02}:00:00Z"
    first = [event(1, 50.0, at(10)), event(2, 55.0, at(12)), event(3, 70.0, at(9), "1100015"), event(4, 120.0, at(20)), event(5, 60.0, "not-a-date")]
    run(spark, folder, root, first)
    assert by_code(spark, root) == {"3550308": (10, 50.0, 12, 55.0, 5.0), "1100015": (9, 70.0, 9, 70.0, 0.0)}
    late = [event(6, 40.004, at(8)), event(7, 55.0, at(12)), event(8, 52.0, at(11)), event(9, 0.0, at(13), "1100015"), event(10, 71.0, at(9), "1100015")]
    run(spark, folder, root, late)
    wanted = {"3550308": (8, 40.0, 12, 55.0, 15.0), "1100015": (9, 71.0, 13, 0.0, -71.0)}
    assert by_code(spark, root) == wanted
    run(spark, folder, root, [])
    assert by_code(spark, root) == wanted
    # Everything sent again in another order to a new store gives the same.
    everything = [*first, *late, *late]
    random.Random(1).shuffle(everything)
    run(spark, f"{folder}2", f"{root}2", everything)
    assert by_code(spark, f"{root}2") == wanted
