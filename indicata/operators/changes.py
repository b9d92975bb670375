"""Value by value differences between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEW, REMOVED, CHANGED = "NOVA", "REMOVIDA", "ALTERADA"


def change_log(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and other column whose value differs: ``mudanca`` (NOVA, REMOVIDA or
    ALTERADA), ``coluna``, ``antes`` and ``depois``.

    Both versions have one row per key and the same columns; those outside the key are of one type.
    NULL equals NULL, also in keys, and NaN equals NaN. A version without the key counts as all
    NULL. Applied to ``old``, the log gives ``new``. One shuffle brings both versions together.
    """
    rest = [c for c in old.columns if c not in keys]
    side = lambda df, name: df.select(*keys, F.struct(*rest).alias(name))
    both = side(old, "old").unionByName(side(new, "new"), allowMissingColumns=True).groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    values = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"old.{c}").alias("antes"), F.col(f"new.{c}").alias("depois")) for c in rest])
    change = F.when(F.col("old").isNull(), NEW).when(F.col("new").isNull(), REMOVED).otherwise(CHANGED)
    differ = F.filter(values, lambda v: ~v["antes"].eqNullSafe(v["depois"]))
    return both.select(*keys, change.alias("mudanca"), F.inline(differ))
