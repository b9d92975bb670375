"""Each query with reference SQL returns exactly the rows its SQL states, on the
regular tables and on the small tables with NULLs, repeats and repeated keys."""

import pytest

from indicata.plans.sql import reference_sql
from tests.helpers import duckdb_rows, same_multiset, spark_rows
from tests.query_index import JOBS

SQL = reference_sql()
NAMES = sorted(SQL)


def test_every_reference_sql_has_a_job():
    assert set(NAMES) <= set(JOBS)


def _check(spark, data_dir, name):
    expected, cols = duckdb_rows(data_dir, SQL[name])
    df = JOBS[name](spark, data_dir)
    assert set(cols) <= set(df.columns), (cols, df.columns)
    ok, diff = same_multiset(spark_rows(df, cols), expected)
    assert ok, f"{name}\n{diff}"


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
