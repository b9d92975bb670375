"""Values of stream reports, profiles and change logs on rows made up for the tests."""

import os
import random

from pyspark.sql import functions as F
from indicata.operators.changes import change_log
from indicata.plans.profiling import approx_distinct_units, profile_shape
from indicata.plans.silver import quarantine_reasons
from indicata.plans.year_profiles import PROFILE_SCHEMA, span_answers, update_profiles
from tests.test_small_tables import write
from tests.test_streaming import  log


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_a_change_log_turns_the_old_version_into_the_new_one(spark):
    ddl = "ano int, id string, x double, y double"
    nan = float("nan")
    old = {(2021, "a"): (1.0, None), (2021, None): (nan, 2.0), (None, "c"): (5.0, 6.0), (2022, "gone"): (1.0, None), (2022, "same"): (nan, None)}
    new = {(2021, "a"): (1.0, 3.0), (2021, None): (None, 2.0), (None, "c"): (5.0, nan), (2023, "new"): (None, 7.0), (2022, "same"): (nan, None)}
    frame = lambda version: spark.createDataFrame([(*k, *v) for k, v in version.items()], ddl)
    changes = change_log(frame(old), frame(new), ["ano", "id"]).collect()
    assert sorted((r["id"] or "", r["coluna"], r["mudanca"]) for r in changes) == [
        ("", "x", "ALTERADA"), ("a", "y", "ALTERADA"), ("c", "y", "ALTERADA"), ("gone", "x", "REMOVIDA"), ("new", "y", "NOVA"),
    ]
    made = {k: dict(zip("xy", v)) for k, v in old.items()}
    for r in changes:
        key = (r["ano"], r["id"])
        assert str(made.get(key, {}).get(r["coluna"])) == str(r["antes"])
        made.setdefault(key, {"x": None, "y": None})[r["coluna"]] = r["depois"]
        if r["mudanca"] == "REMOVIDA":
            made.pop(key)
    assert str(sorted(made.items(), key=str)) == str(sorted(((k, dict(zip("xy", v))) for k, v in new.items()), key=str))
    assert change_log(frame(new), frame(new), ["ano", "id"]).count() == 0


def test_year_profiles_answer_spans_and_are_replaced_alone(spark, tmp_path):
    rng = random.Random(2)
    path = str(tmp_path / "profiles")
    rows = [(year, f"{rng.randint(1_000_000, 1_000_400)}", rng.randint(0, 10_000) / 100) for year in (2021, 2022, 2024) for _ in range(900)]
    frame = lambda own: spark.createDataFrame(own, "ano int, id_municipio string, taxa_alfabetizacao double")
    stored = lambda: spark.read.schema(PROFILE_SCHEMA).parquet(path)

    def check(own):
        got = {(r["ano_de"], r["ano_ate"]): r for r in span_answers(stored()).collect()}
        assert set(got) == {(a, b) for a in (2021, 2022, 2024) for b in (2021, 2022, 2024) if a <= b}
        for (a, b), r in got.items():
            span = [x for x in own if a <= x[0] <= b]
            rates = sorted(x[2] for x in span)
            cents = sum(round(x * 100) for x in rates)
            assert (r["linhas"], r["taxa_min"], r["taxa_max"]) == (len(span), rates[0], rates[-1])
            assert r["taxa_media"] == (2 * cents + len(span)) // (2 * len(span)) / 100
            assert abs(r["municipios"] - len({x[1] for x in span})) <= 0.05 * len({x[1] for x in span})
            for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
                assert sum(x < r[name] for x in rates) <= q * len(rates) and sum(x > r[name] for x in rates) <= (1 - q) * len(rates)

    update_profiles(frame(rows), path)
    check(rows)
    before = {f for year in (2021, 2024) for f in os.listdir(f"{path}/ano={year}")}
    revised = [(2022, x[1], round(100 - x[2], 2)) for x in rows if x[0] == 2022]
    update_profiles(frame(revised), path)
    check([x for x in rows if x[0] != 2022] + revised)
    assert before == {f for year in (2021, 2024) for f in os.listdir(f"{path}/ano={year}")}
    assert span_answers(stored().where(F.lit(False))).count() == 0
