"""Numeric column helpers.

Rounding is half away from zero on the value's shortest decimal text, which is what
Spark's ``round`` does for doubles (1.005 rounds to 1.01).

Means and deviations of values that already carry at most two decimals are computed
from exact decimal sums, so the result does not depend on the order in which partial
aggregates are merged. That keeps reruns bit-identical and lets partial aggregation run
map-side on hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-decimal values are summed as decimals of this type: exact, and wide enough for
# any rate or score summed over trillions of rows.
_EXACT = "decimal(20,2)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals; NULL and NaN pass through."""
    return F.round(col_(c), scale)


def is_missing(c: str | Column) -> Column:
    """True for NULL or NaN (never NULL itself)."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def present(c: str | Column) -> Column:
    """The value, with NaN turned into NULL so aggregates skip it."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def in_range(c: str | Column, lo: float, hi: float) -> Column:
    """Never-NULL test: value present, not NaN and within ``[lo, hi]``."""
    c = col_(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & c.between(lo, hi), F.lit(False))


def _exact(c: str | Column) -> Column:
    return present(c).try_cast(_EXACT)


def hundredths(c: str | Column) -> Column:
    """A two-decimal value as an exact whole number of hundredths (NaN gives NULL)."""
    return F.round(present(c) * 100).try_cast("long")


def mean_2dp(c: str | Column) -> Column:
    """Aggregate: mean of non-missing two-decimal values, rounded half up to 2 decimals.

    Values are summed as whole hundredths and the quotient is rounded with integer
    division, ``sign(s) * ((2|s| + n) div 2n)``, so the result is the true rounded mean
    whatever the row order or group size.
    """
    h = hundredths(c)
    s = F.sum(h)
    n = F.count(h)
    rounded = F.signum(s) * F.call_function("div", F.abs(s) * 2 + n, n * 2)
    return F.when(n > 0, rounded / 100).cast("double")


def stddev_2dp(c: str | Column) -> Column:
    """Aggregate: sample standard deviation of two-decimal values, rounded to 2 decimals.

    Computed from exact sums of values and squares; NULL for fewer than two values.
    """
    d = _exact(c)
    n = F.count(d)
    s1 = F.sum(d)
    s2 = F.sum(d * d)
    var = (s2 - s1 * s1 / n) / (n - 1)
    return F.when(n >= 2, F.round(F.sqrt(F.greatest(var.cast("double"), F.lit(0.0))), 2))


def pct(part: Column, whole: Column, scale: int = 1, empty: float | None = 0.0) -> Column:
    """``100 * part / whole`` rounded half up; ``empty`` when ``whole`` is zero."""
    share = F.round(F.try_divide(part.cast("decimal(38,6)") * 100, whole.cast("decimal(38,6)")), scale)
    fallback = F.lit(empty).cast("double") if empty is not None else F.lit(None).cast("double")
    return F.when(whole > 0, share.cast("double")).otherwise(fallback)
