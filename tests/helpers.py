"""Comparison helpers for query results."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "municipal_results",
    "state_results",
    "national_targets",
    "state_targets",
    "municipal_targets",
    "stream_messages",
    "csv_deliveries",
]


def norm(value, places: int = 6):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duckdb_rows(data_dir: str, sql: str, columns=None):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(norm(r[i]) for i in idx) for r in rows], names


def same_multiset(a, b) -> tuple[bool, str]:
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"spark only: {only_a}\nsql only: {only_b}"
