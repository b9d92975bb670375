from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.context import RunContext
from indicata.operators.snapshot import folder_fingerprint, partition_fingerprint, snapshot_diff
from indicata.plans.bronze import bronze_ingest
from indicata.plans.silver import silver_refine
from indicata.sources.lake import (
    Lake,
    catalog_register,
    overwrite_partition,
    partition_count,
    partition_overwrite,
    partitioned_scan,
    read_folder,
)

MUNI_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in L.MUNICIPAL_RESULTS.fields)


def muni(spark, rows):
    return spark.createDataFrame([tuple(list(r) + [None] * (15 - len(r))) for r in rows], MUNI_DDL)


def test_dynamic_overwrite_keeps_other_years(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(2023, "a"), (2024, "b")], "ano int, v string")
    assert partition_overwrite(df, path) == 2
    partition_overwrite(spark.createDataFrame([(2024, "c")], "ano int, v string"), path)
    got = sorted((r["ano"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [(2023, "a"), (2024, "c")]


def test_partition_pruning_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "p")
    partition_overwrite(spark.createDataFrame([(2023, "a"), (2024, "b")], "ano int, v string"), path)
    plan = partitioned_scan(spark, path, periods=[2024])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024" in plan


def test_quarantine_day_is_replaced_even_when_empty(spark, tmp_path):
    path = str(tmp_path / "q")
    rows = spark.createDataFrame([("x",)], "v string")
    overwrite_partition(rows, path, "anomesdia", "20260101")
    overwrite_partition(rows, path, "anomesdia", "20260102")
    assert overwrite_partition(rows.where("false"), path, "anomesdia", "20260102") == 0
    got = sorted((r["anomesdia"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [(20260101, "x")]


def test_fingerprint_ignores_order_and_stamps_but_not_repeats(spark):
    df = spark.createDataFrame([(2024, "a", None, "s1"), (2024, "b", 1.5, "s1"), (2025, "", 2.0, "s1")], "ano int, k string, x double, _ingestion_timestamp string")
    base = {r["particao"]: r["hash_negocio"] for r in partition_fingerprint(df, ["ano"], L.VOLATILE_COLUMNS).collect()}
    shuffled = df.repartition(3).select("x", "_ingestion_timestamp", "k", "ano").withColumn("_ingestion_timestamp", F.lit("s2"))
    assert {r["particao"]: r["hash_negocio"] for r in partition_fingerprint(shuffled, ["ano"], L.VOLATILE_COLUMNS).collect()} == base
    repeated = df.unionByName(df.where("k = 'a'"))
    changed = {r["particao"]: r["hash_negocio"] for r in partition_fingerprint(repeated, ["ano"], L.VOLATILE_COLUMNS).collect()}
    assert changed["ano=2024"] != base["ano=2024"] and changed["ano=2025"] == base["ano=2025"]
    nulls = df.withColumn("k", F.when(F.col("k") == "", F.lit(None)).otherwise(F.col("k")))
    assert {r["particao"]: r["hash_negocio"] for r in partition_fingerprint(nulls, ["ano"]).collect()}["ano=2025"] != base["ano=2025"]


def test_snapshot_diff_flags_missing_partitions(spark):
    a = spark.createDataFrame([("p1", 1, "h"), ("p2", 1, "h")], "particao string, n_linhas bigint, hash_negocio string")
    b = spark.createDataFrame([("p1", 1, "h"), ("p3", 1, "h")], "particao string, n_linhas bigint, hash_negocio string")
    got = {r["particao"]: r["idempotente"] for r in snapshot_diff(a, b).collect()}
    assert got == {"p1": True, "p2": False, "p3": False}


def test_silver_rerun_is_identical_and_reprocessing_touches_only_chosen_years(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    run = RunContext("t")
    raw = muni(spark, [(2023, "1234567", 2, "3", 50.0), (2024, "1234567", 2, "3", 60.0), (2019, "123", 2, "3", 70.0)])
    bronze_ingest(spark, lake, run, {L.INDICADOR_MUNICIPIO.name: raw}, entities=[L.INDICADOR_MUNICIPIO], fail_on_error=False)
    tables = {"pass": lake.silver_pass(L.INDICADOR_MUNICIPIO.name)}
    by = {"pass": ["ano"]}
    report = silver_refine(spark, lake, run, entities=[L.INDICADOR_MUNICIPIO]).first()
    assert (report["passed"], report["quarantined"]) == (2, 1)
    first = folder_fingerprint(spark, tables, by, L.VOLATILE_COLUMNS).collect()
    silver_refine(spark, lake, run.later(), entities=[L.INDICADOR_MUNICIPIO])
    assert sorted(folder_fingerprint(spark, tables, by, L.VOLATILE_COLUMNS).collect()) == sorted(first)
    lowered = raw.where("ano = 2024").withColumn("taxa_alfabetizacao", F.col("taxa_alfabetizacao") - 1)
    silver_refine(spark, lake, run.later(), entities=[L.INDICADOR_MUNICIPIO], periods=[2024], sources={L.INDICADOR_MUNICIPIO.name: lowered})
    after = {r["particao"]: r["hash_negocio"] for r in folder_fingerprint(spark, tables, by, L.VOLATILE_COLUMNS).collect()}
    before = {r["particao"]: r["hash_negocio"] for r in first}
    assert after["pass/ano=2023"] == before["pass/ano=2023"]
    assert after["pass/ano=2024"] != before["pass/ano=2024"]


def test_catalog_tables_are_external_and_see_new_partitions(spark, tmp_path):
    path = str(tmp_path / "gold")
    partition_overwrite(spark.createDataFrame([(2023, 1)], "ano int, v int"), path)
    name = catalog_register(spark, "test_catalog", "view_a", path)
    assert partition_count(spark, name) == 1
    partition_overwrite(spark.createDataFrame([(2024, 2)], "ano int, v int"), path)
    name = catalog_register(spark, "test_catalog", "view_a", path)
    assert partition_count(spark, name) == 2
    assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == 2
    spark.sql(f"DROP TABLE {name}")
    assert spark.read.parquet(path).count() == 2


def test_folders_without_data_have_no_partitions(spark, tmp_path):
    empty = str(tmp_path / "empty")
    partition_overwrite(spark.createDataFrame([], "ano int, v int"), empty)
    assert read_folder(spark, empty) is None and read_folder(spark, str(tmp_path / "missing")) is None
    assert folder_fingerprint(spark, {"t": empty}, {"t": ["ano"]}).count() == 0
    name = catalog_register(spark, "test_catalog", "empty_view", empty, spark.createDataFrame([], "v int, ano int").schema, ["ano"])
    assert partition_count(spark, name) == 0 and spark.table(name).count() == 0


def test_partial_rerun_keeps_rejects_of_other_years(spark, tmp_path):
    lake, run, spec = Lake(str(tmp_path / "lake")), RunContext("t"), L.INDICADOR_MUNICIPIO
    raw = muni(spark, [(2023, "123", 2, "3", 50.0), (2024, "456", 2, "3", 60.0), (2024, "789", 2, "3", 60.0), (None, "1234567", 2, "3", 1.0)])
    silver_refine(spark, lake, run, entities=[spec], sources={spec.name: raw})
    fixed = raw.where("id_municipio != '789'")
    report = silver_refine(spark, lake, run, entities=[spec], periods=[2024], sources={spec.name: fixed}).first()
    assert (report["passed"], report["quarantined"]) == (0, 1)
    rejects = spark.read.parquet(lake.quarantine(spec.name)).collect()
    assert sorted((r["ano"] or 0, r["id_municipio"]) for r in rejects) == [(0, "1234567"), (2023, "123"), (2024, "456")]
