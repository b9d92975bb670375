"""Row-level transforms shared by the layers: projections with renames, equality
filters on segments, rounding by column-name prefix and run-constant stamps."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.functions.numeric import round2


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (in its order), renamed to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def segment_filter(df: DataFrame, **equals: object) -> DataFrame:
    """Rows whose columns equal the given values (all of them); pushed to the scan."""
    if not equals:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c) == v for c, v in equals.items()]))


def round_by_prefix(df: DataFrame, prefix: str, scale: int = 2) -> DataFrame:
    """Round, half away from zero, every column whose name starts with ``prefix``."""
    return df.withColumns({c: round2(c, scale) for c in df.columns if c.startswith(prefix)})


def lineage_stamp(df: DataFrame, stamps: Mapping[str, object]) -> DataFrame:
    """Add run-constant columns (processing time, date, job, source)."""
    return df.withColumns({name: v if hasattr(v, "alias") else F.lit(v) for name, v in stamps.items()})
