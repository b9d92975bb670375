"""Data-quality operators: table-level checks with a gate, row-level rules with routing.

Table-level checks for one table (or for each group, such as each delivered file) are
evaluated in a single aggregation, so a whole check suite costs one scan. Row-level
rules become never-NULL boolean columns, so the pass and quarantine sets are disjoint
and together hold every input row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.functions.numeric import pct

PASS = "PASS"
FAIL = "FAIL"
WARN = "WARN"


@dataclass(frozen=True)
class Check:
    """A table-level check. ``kind`` is ``not_null``, ``range`` or ``in_set``.

    ``range`` counts present values outside ``[lo, hi]`` (NaN counts as outside);
    ``in_set`` counts present values whose text is not in ``values``. NULL is only a
    violation for ``not_null``.
    """

    kind: str
    column: str
    level: str = WARN
    lo: float | None = None
    hi: float | None = None
    values: tuple[str, ...] = ()

    def violated(self, c: Column | None = None) -> Column | None:
        """Per-row test: does this value violate the check? ``c`` defaults to the
        check's column; NULL for a check of unknown kind."""
        c = F.col(self.column) if c is None else c
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "range":
            return c.isNotNull() & (F.isnan(c) | ~c.between(self.lo, self.hi))
        if self.kind == "in_set":
            return c.isNotNull() & ~c.cast("string").isin(*self.values)
        return None

    def violations(self, c: Column | None = None, where: Column | None = None) -> Column | None:
        """Aggregate: rows violating the check (among rows satisfying ``where``)."""
        bad = self.violated(c)
        if bad is None:
            return None
        return F.count_if(bad if where is None else (where & bad))


@dataclass(frozen=True)
class RowRule:
    """A row-level rule that yields a never-NULL flag column.

    ``kind`` is ``length`` (present with exactly ``length`` characters), ``range``
    (present, not NaN, within ``[lo, hi]``) or ``not_null``. Only ``gating`` rules decide
    the verdict; ``message`` (when given) names the rule in quarantine reasons.
    """

    flag: str
    kind: str
    column: str
    message: str | None = None
    gating: bool = True
    length: int | None = None
    lo: float | None = None
    hi: float | None = None

    def expr(self, numeric_nan: bool = True) -> Column:
        c = F.col(self.column)
        if self.kind == "length":
            ok = c.isNotNull() & (F.length(c) == self.length)
        elif self.kind == "range":
            ok = c.isNotNull() & c.between(self.lo, self.hi)
            if numeric_nan:
                ok = ok & ~F.isnan(c)
        elif self.kind == "not_null":
            ok = c.isNotNull()
        else:
            raise ValueError(f"unknown rule kind {self.kind!r}")
        return F.coalesce(ok, F.lit(False))

    def pushable(self) -> Column:
        """A plain predicate every passing row satisfies, simple enough for the Parquet
        scan to evaluate (and to prune year partitions with)."""
        c = F.col(self.column)
        if self.kind == "range":
            return c.isNotNull() & (c >= self.lo) & (c <= self.hi)
        return c.isNotNull()


class GateFailed(RuntimeError):
    """Raised after a gate report when a FAIL-level check is violated."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def violation_counts(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()) -> DataFrame:
    """One aggregation: per group, ``rows_read`` and ``violacoes``, the array of each
    check's violation count in declared order (NULL for a check of unknown kind)."""
    counts = [
        (c.violations() if c.violations() is not None else F.lit(None)).cast("long") for c in checks
    ]
    aggs = [F.count(F.lit(1)).alias("rows_read"), F.array(*counts).cast("array<bigint>").alias("violacoes")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def score_counts(rows_read: int, violations: Sequence[int | None], checks: Sequence[Check]) -> dict:
    """Gate verdict from collected counts: checks passed, violated FAIL and WARN checks,
    the score (percentage passed, half up to 1 decimal; 100 with no checks) and
    whether the data may be written (no violated FAIL check)."""
    passed = sum(1 for v in violations if v == 0)
    failed = sum(1 for v, c in zip(violations, checks) if v != 0 and c.level == FAIL)
    warned = sum(1 for v, c in zip(violations, checks) if v != 0 and c.level != FAIL)
    total = len(checks)
    score = 100.0 if total == 0 else ((passed * 2000 + total) // (2 * total)) / 10
    return {
        "rows_read": int(rows_read),
        "checks_passed": passed,
        "fail_checks": failed,
        "warn_checks": warned,
        "score": score,
        "written": failed == 0,
    }


def _is_fractional(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def row_flags(df: DataFrame, rules: Sequence[RowRule], verdict: str = "_dq_passou") -> DataFrame:
    """Add one never-NULL flag per rule and the verdict: the AND of the gating flags.
    The NaN test of a range rule applies to fractional columns only."""
    flagged = df.withColumns({r.flag: r.expr(_is_fractional(df, r.column)) for r in rules})
    gating = [F.col(r.flag) for r in rules if r.gating]
    ok = F.lit(True)
    for g in gating:
        ok = ok & g
    return flagged.withColumn(verdict, ok)


def quarantine_reason(rules: Sequence[RowRule]) -> Column:
    """The messages of all failed gating rules, joined with ``", "`` in rule order."""
    parts = [F.when(~F.col(r.flag), F.lit(r.message)) for r in rules if r.gating and r.message]
    return F.concat_ws(", ", *parts)


def split_routes(flagged: DataFrame, verdict: str = "_dq_passou") -> tuple[DataFrame, DataFrame]:
    """The passing and the rejected rows; disjoint and complete since flags are never NULL."""
    return flagged.where(F.col(verdict)), flagged.where(~F.col(verdict))


def routing_counts(flagged: DataFrame, verdict: str = "_dq_passou") -> DataFrame:
    """One row: rows passed, rows quarantined and the pass percentage (1 decimal, 0 when
    empty), all from one aggregation over the flags."""
    return flagged.agg(
        F.count_if(F.col(verdict)).alias("passed"),
        F.count_if(~F.col(verdict)).alias("quarantined"),
    ).withColumn("pct_passed", pct(F.col("passed"), F.col("passed") + F.col("quarantined")))
