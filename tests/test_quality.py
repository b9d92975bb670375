import pytest
from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.context import RunContext
from indicata.operators.quality import Check, GateFailed, score_counts, violation_counts
from indicata.plans.bronze import bronze_ingest
from indicata.plans.silver import VERDICT, quarantined, refine
from indicata.sources.lake import Lake

MUNI_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in L.MUNICIPAL_RESULTS.fields)
STATE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in L.STATE_RESULTS.fields)


def muni(spark, rows):
    full = [tuple(list(r) + [None] * (15 - len(r))) for r in rows]
    return spark.createDataFrame(full, MUNI_DDL)


def test_checks_with_one_null(spark):
    df = spark.createDataFrame([(None,), ("3",)], "rede string").withColumn("x", F.lit(None).cast("double"))
    checks = [Check("not_null", "rede", "FAIL"), Check("range", "x", "WARN", lo=0, hi=100), Check("in_set", "rede", "WARN", values=("3",))]
    assert violation_counts(df, checks).first()["violacoes"] == [1, 0, 0]


def test_range_counts_nan_as_outside(spark):
    df = spark.createDataFrame([(float("nan"),), (50.0,), (120.0,), (None,)], "x double")
    assert violation_counts(df, [Check("range", "x", "WARN", lo=0, hi=100)]).first()["violacoes"] == [2]


def test_gate_score(spark):
    df = spark.createDataFrame([("9", 1)], "rede string, ano int")
    checks = [Check("not_null", "ano", "FAIL")] * 4 + [Check("in_set", "rede", "WARN", values=("0", "3"))]
    s = score_counts(1, violation_counts(df, checks).first()["violacoes"], checks)
    assert (s["score"], s["checks_passed"], s["fail_checks"], s["warn_checks"], s["written"]) == (80.0, 4, 0, 1, True)
    assert score_counts(1, [], [])["score"] == 100.0


def test_bronze_raises_after_writing_passing_entities(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    good = spark.createDataFrame([(2024, "Pública", 60.0) + (70.0,) * 7 + (80.0,)], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in L.NATIONAL_TARGETS.fields))
    bad = muni(spark, [(2024, None, 2, "3", 50.0)])
    with pytest.raises(GateFailed) as err:
        bronze_ingest(spark, lake, RunContext("t"), {"meta_brasil": good, "indicador_municipio": bad}, entities=[L.META_BRASIL, L.INDICADOR_MUNICIPIO])
    report = {r["entidade"]: r["written"] for r in err.value.report.collect()}
    assert report == {"meta_brasil": True, "indicador_municipio": False}
    assert spark.read.parquet(lake.bronze("meta_brasil")).count() == 1


def flags(spark, rows, spec=L.INDICADOR_MUNICIPIO):
    return refine(muni(spark, rows) if spec is L.INDICADOR_MUNICIPIO else rows, spec)


def test_municipal_rate_rule_after_rounding(spark):
    rows = [(2024, "1234567", 2, "3", r) for r in (0.0, 100.0, 100.004, 100.01, None, float("nan"), -0.004)]
    got = [r[VERDICT] for r in flags(spark, rows).collect()]
    assert got == [True, True, True, False, False, False, True]


def test_year_rule(spark):
    rows = [(y, "1234567", 2, "3", 50.0) for y in (2019, 2020, 2030, 2031, None)]
    assert [r["_dq_ano_valido"] for r in flags(spark, rows).collect()] == [False, True, True, False, False]


def test_state_rate_is_flagged_not_gating(spark):
    df = spark.createDataFrame([(2024, "BA", 2, "3", 120.0) + (None,) * 10], STATE_DDL)
    r = refine(df, L.INDICADOR_UF).first()
    assert r["_dq_taxa_valida"] is False and r[VERDICT] is True


def test_letters_pass_silver_length_rule(spark):
    assert flags(spark, [(2024, "ABCDEFG", 2, "3", 50.0)]).first()[VERDICT] is True


def test_quarantine_lists_every_failed_rule_in_order(spark):
    f = flags(spark, [(2019, "123456", 2, "3", 120.0)])
    reason = quarantined(f, L.INDICADOR_MUNICIPIO, RunContext("t")).first()["_quarentena_motivo"]
    assert reason == ", ".join([L.MSG_MUNICIPALITY, L.MSG_RATE, L.MSG_YEAR])


def test_pass_and_quarantine_partition_the_input(spark):
    rows = [(2024, "1234567", 2, "3", 50.0), (2024, None, 2, "3", 50.0), (None, None, None, None, None), (2024, "1234567", 2, "3", 50.0)]
    f = flags(spark, rows)
    assert f.where(F.col(VERDICT)).count() + f.where(~F.col(VERDICT)).count() == len(rows)
    assert f.where(F.col(VERDICT).isNull()).count() == 0
