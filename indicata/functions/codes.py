"""Code decoding, lookups, gaps, statuses and risk bands as native column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicata.functions.numeric import col_, is_missing


def literal_map(mapping: Mapping[str, str]) -> Column:
    """A constant ``map<string,string>`` column; folded into the plan by Catalyst."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def code_decode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace known codes by their label. Unknown codes pass through; NULL stays NULL."""
    c = col_(c)
    return F.coalesce(F.try_element_at(literal_map(mapping), c), c)


def prefix_lookup(c: str | Column, width: int, mapping: Mapping[str, str]) -> Column:
    """Map the first ``width`` characters through ``mapping``; unknown prefixes give NULL."""
    return F.try_element_at(literal_map(mapping), F.substring(col_(c), 1, width))


def target_gap(actual: str | Column, target: str | Column, scale: int = 2) -> Column:
    """``actual - target`` rounded half up; NULL when either side is missing."""
    a, t = col_(actual), col_(target)
    return F.when(~is_missing(a) & ~is_missing(t), F.round(a - t, scale))


def target_status(
    actual: str | Column,
    target: str | Column,
    met: str = "ATINGIU",
    not_met: str = "NAO_ATINGIU",
    missing: str | None = None,
) -> Column:
    """``met`` when actual >= target, else ``not_met``.

    A missing target (NULL or NaN) gives ``missing`` when given, else ``not_met``.
    NaN never meets a target, although Spark orders NaN above every number.
    """
    a, t = col_(actual), col_(target)
    ok = ~is_missing(a) & ~is_missing(t) & (a >= t)
    status = F.when(ok, F.lit(met)).otherwise(F.lit(not_met))
    if missing is not None:
        status = F.when(is_missing(t), F.lit(missing)).otherwise(status)
    return status


def risk_band(
    c: str | Column,
    cuts: Sequence[float],
    labels: Sequence[str],
    missing: str,
) -> Column:
    """Band a value: below ``cuts[i]`` gives ``labels[i]``, at or above the last cut gives
    ``labels[-1]``; a missing value (NULL or NaN) gives ``missing``."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one label more than cuts")
    c = col_(c)
    expr = F.when(is_missing(c), F.lit(missing))
    for cut, label in zip(cuts, labels):
        expr = expr.when(c < cut, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
