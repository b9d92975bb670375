"""Physical plans: no Python evaluation, one scan per check suite, filters at the scan."""

from functools import reduce

import pytest

from indicata import literacy as L
from indicata.operators.quality import violation_counts
from indicata.plans import bronze, profiling, reports
from indicata.sources.tables import read_entity
from tests.query_index import JOBS

LAZY = {name: fn for name, fn in JOBS.items() if fn.__module__.endswith(("reports", "exploration", "silver"))}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_python_evaluation(spark, sf001, name):
    text = plan(LAZY[name](spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_check_suite_scans_once(spark, sf001):
    df = violation_counts(read_entity(spark, sf001, L.INDICADOR_MUNICIPIO), L.INDICADOR_MUNICIPIO.checks)
    assert plan(df).count("FileScan") == 1


def test_all_gates_are_one_job_over_one_scan_each(spark, sf001):
    sources = bronze.raw_sources(spark, sf001)
    parts = [violation_counts(sources[s.name], s.checks) for s in L.ENTITIES]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    assert plan(union).count("FileScan") == len(L.ENTITIES)


def test_silver_rules_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    text = plan(reports.unit_attainment_view(spark, sf001))
    assert "GreaterThanOrEqual(ano,2020)" in text and "LessThanOrEqual(ano,2030)" in text
    assert "EqualTo(rede,3)" in text


def test_profiles_do_not_hold_values_in_one_buffer(spark, sf001):
    text = plan(profiling.profile_box_stats(spark, sf001))
    assert "percentile(" not in text.lower()


def test_delivery_gates_scan_the_lines_once(spark, sf001):
    from indicata.plans.deliveries import delivered_lines, file_gates

    assert plan(file_gates(delivered_lines(spark, sf001))).count("FileScan") == 1
