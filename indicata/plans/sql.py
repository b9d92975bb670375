"""Reference SQL for queries whose result plain SQL can state exactly.

Each ``<query>.sql`` file beside this module is written for DuckDB over the raw tables
registered as views under their own names. They restate, independently of the Spark
code, what the query must return, and serve as its test oracle.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
