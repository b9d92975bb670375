"""Audits of published output: duplicates, missing fields, malformed keys, ranges and
orphans. Each is a single aggregation or filter, run where the data lives."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Exactly seven ASCII digits; \A and \z anchor the whole text (``$`` would also accept a
# trailing line break).
SEVEN_DIGITS = r"\A[0-9]{7}\z"


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "ocorrencias") -> DataFrame:
    """Keys seen more than once, with their row counts; NULL is a key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def rows_missing(df: DataFrame, required: Sequence[str], out: str = "linhas_com_nulos") -> DataFrame:
    """Exactly one row: the number of rows with any required column NULL."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return df.agg(F.count_if(any_null).alias(out))


def malformed_keys(df: DataFrame, column: str, pattern: str = SEVEN_DIGITS) -> DataFrame:
    """Rows whose present key does not match ``pattern``; NULL keys are not listed."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.rlike(pattern))


def out_of_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies below ``lo`` or above ``hi``; NULL is not listed."""
    c = F.col(column)
    return df.where((c < lo) | (c > hi))


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Distinct ``out`` values of child rows with no parent row of equal keys. NULL keys
    never match, so they are reported. An anti-join, not an outer join plus a filter."""
    return child.join(parent.select(*keys), list(keys), "left_anti").select(out).distinct()
