import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.functions.codes import code_decode, prefix_lookup, risk_band, target_gap, target_status
from indicata.functions.hashing import record_hash
from indicata.functions.numeric import mean_2dp, round2, stddev_2dp


def test_record_hash_skips_null_parts(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "k1 string, k2 string, k3 string")
    hashes = [r[0] for r in df.select(record_hash(["k1", "k2", "k3"])).collect()]
    expected = spark.range(1).select(F.md5(F.lit("a|b"))).first()[0]
    assert hashes == [expected, expected]


def test_code_decode_and_prefix_lookup(spark):
    df = spark.createDataFrame([("3", "3550308"), ("9", "9912345"), (None, None)], "rede string, code string")
    rows = df.select(code_decode("rede", L.REDE_LABELS), prefix_lookup("code", 2, L.STATE_BY_PREFIX)).collect()
    assert [tuple(r) for r in rows] == [("municipal", "SP"), ("9", None), (None, None)]


def test_gap_and_status(spark):
    df = spark.createDataFrame(
        [(70.0, 70.0), (69.99, 70.0), (70.0, None), (70.0, float("nan"))], "a double, t double"
    )
    rows = df.select(target_gap("a", "t").alias("g"), target_status("a", "t").alias("s")).collect()
    assert [r["g"] for r in rows] == [0.0, -0.01, None, None]
    assert [r["s"] for r in rows] == ["ATINGIU", "NAO_ATINGIU", "NAO_ATINGIU", "NAO_ATINGIU"]


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(59.99,), (60.0,), (74.99,), (75.0,), (None,), (float("nan"),)], "x double")
    rows = df.select(risk_band("x", L.RISK_CUTS, L.RISK_LABELS, "SEM_DADO")).collect()
    assert [r[0] for r in rows] == ["CRITICO", "ATENCAO", "ATENCAO", "NORMAL", "SEM_DADO", "SEM_DADO"]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (100.004,), (-0.005,), (59.996,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round2("x")).collect()] == [1.01, 100.0, -0.01, 60.0, 2.68]


def _exact_mean(values):
    vals = [Decimal(str(v)) for v in values]
    return float((sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_mean_2dp_is_exact_half_up(spark):
    rng = random.Random(5)
    groups = {g: [round(rng.uniform(-100, 100), 2) for _ in range(rng.randint(1, 40))] for g in range(60)}
    groups[60] = [0.01, 0.02]
    groups[61] = [-0.01, -0.02]
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [(62, None), (62, float("nan"))]
    df = spark.createDataFrame(rows, "g int, x double").repartition(7)
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(mean_2dp("x").alias("m")).collect()}
    for g, vs in groups.items():
        assert got[g] == _exact_mean(vs), g
    assert got[62] is None


def test_stddev_2dp(spark):
    df = spark.createDataFrame([("a", 50.0), ("b", 40.0), ("b", 60.0)], "g string, x double")
    got = {r["g"]: r["s"] for r in df.groupBy("g").agg(stddev_2dp("x").alias("s")).collect()}
    assert got == {"a": None, "b": 14.14}
