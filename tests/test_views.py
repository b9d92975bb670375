import random

from indicata.operators.aggregates import greatest_per_key, grouped_stats, latest_rows, period_pivot_delta
from indicata.operators.audits import duplicate_keys, malformed_keys, orphans, rows_missing
from indicata.plans.gold import unit_attainment


def test_grouped_stats_deviation(spark):
    df = spark.createDataFrame([("a", 50.0), ("b", 40.0), ("b", 60.0)], "g string, x double")
    got = {r["g"]: (r["taxa_media"], r["taxa_desvio"]) for r in grouped_stats(df, ["g"], "x").collect()}
    assert got == {"a": (50.0, None), "b": (50.0, 14.14)}


def test_period_delta_null_when_first_year_missing(spark):
    df = spark.createDataFrame([("AA", 2021, 50.0), ("AA", 2025, 60.0), ("BB", 2025, 70.0)], "k string, ano int, x double")
    got = {r["k"]: r["variacao_pp"] for r in period_pivot_delta(df, "k", "ano", "x").collect()}
    assert got == {"AA": 10.0, "BB": None}


def test_period_delta_single_year(spark):
    df = spark.createDataFrame([("AA", 2025, 50.0)], "k string, ano int, x double")
    assert period_pivot_delta(df, "k", "ano", "x").first()["variacao_pp"] is None


def test_greatest_per_key_matches_brute_force(spark):
    rng = random.Random(9)
    vals = [None, float("nan"), 1.0, 2.0, 3.0]
    rows = [(rng.choice(["k1", "k2", None]), rng.choice(vals), rng.choice(vals)) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, a double, b double")

    def rank(v):
        return (0, 0) if v is None else ((2, 0) if v != v else (1, v))

    best = {}
    for k, a, b in rows:
        if k not in best or (rank(a), rank(b)) > (rank(best[k][0]), rank(best[k][1])):
            best[k] = (a, b)
    got = {r["k"]: (rank(r["a"]), rank(r["b"])) for r in greatest_per_key(df, ["k"]).collect()}
    assert got == {k: (rank(a), rank(b)) for k, (a, b) in best.items()}


def test_latest_rows_uses_anchor_year(spark):
    facts = spark.createDataFrame([(2024, 1), (2025, 2), (2026, 3)], "ano int, v int")
    anchor = spark.createDataFrame([(2023,), (2025,)], "ano int")
    assert [r["v"] for r in latest_rows(facts, "ano", anchor).collect()] == [2]


def test_repeated_target_keys_multiply_facts_and_are_audited(spark):
    facts = spark.createDataFrame([("1234567", 2024, 2, "3", 50.0, 700.0)], "id_municipio string, ano int, serie int, rede string, taxa_alfabetizacao double, media_portugues double")
    targets = spark.createDataFrame(
        [("1234567", 2024, 40.0, 80.0, "3 - Médio"), ("1234567", 2024, 60.0, 80.0, "3 - Médio")],
        "id_municipio string, ano int, meta_alfabetizacao_2025 double, meta_alfabetizacao_2030 double, nivel_alfabetizacao string",
    )
    view = unit_attainment(facts, targets)
    assert sorted(r["status_meta_2025"] for r in view.collect()) == ["ATINGIU", "NAO_ATINGIU"]
    assert duplicate_keys(view, ["id_municipio", "ano", "serie"]).first()["ocorrencias"] == 2


def test_audits(spark):
    df = spark.createDataFrame([("1234567", 1), ("ABCDEFG", 1), ("123456", None), (None, 2), ("１２３４５６７", 1), ("1234567\n", 1)], "c string, y int")
    assert sorted(r["c"] for r in malformed_keys(df, "c").collect()) == sorted(["ABCDEFG", "123456", "１２３４５６７", "1234567\n"])
    assert rows_missing(df, ["c", "y"]).first()[0] == 2
    assert rows_missing(df.where("false"), ["c"]).collect()[0][0] == 0
    child = spark.createDataFrame([("SP", 2024), (None, 2024), ("RJ", 2024)], "uf string, ano int")
    parent = spark.createDataFrame([("SP", 2024), ("RJ", 2023)], "uf string, ano int")
    assert sorted(r["uf"] or "-" for r in orphans(child, parent, ["uf", "ano"], "uf").collect()) == ["-", "RJ"]
