"""Mixing of sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all alike) and 1 (as
found) and normalised. The exponent is found by bisection, from a target entropy of the mix
or from a limit on how often the smallest sources may be repeated. The weights become token
budgets, and a budget becomes passes over the source's documents in a random order of blocks:
whole passes, then the leading blocks of one more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicata.llm.storage import stored

BLOCK_BITS = 10
LEVELS = 3


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes, a cheap measure of tokens that needs no blanks between words."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("double")


def bisect_exponent(sources: DataFrame, low_enough: Callable[[Column], Column], precision: int = 28) -> float:
    """The smallest exponent from 0 to 1 for which ``low_enough`` holds over ``sources`` (share).

    ``low_enough`` turns an exponent into an aggregate condition that holds from some exponent
    on. Each job evaluates the fifteen midpoints that four halvings could reach.
    """
    low, width = 0.0, 1.0
    for _ in range(0, precision, 4):
        points = [low + width * k / 16 for k in range(16)]
        row = sources.agg(*(F.coalesce(low_enough(F.lit(p)), F.lit(True)).alias(f"p{k}") for k, p in enumerate(points))).first()
        if row[0]:
            return low
        width /= 16
        low = next((points[k - 1] for k in range(1, 16) if row[k]), points[15])
    return low + width


def entropy_at_most(target: float) -> Callable[[Column], Column]:
    """The mix has an entropy (in nats) of ``target`` or less."""

    def condition(exponent: Column) -> Column:
        raised = F.pow("share", exponent)
        total = F.sum(raised)
        return F.log(total) - exponent * F.sum(raised * F.log("share")) / total <= target

    return condition


def repeats_at_most(limit: float) -> Callable[[Column], Column]:
    """No source is read more than ``limit`` times as often as any other."""

    def condition(exponent: Column) -> Column:
        passes = F.pow("share", exponent - 1)
        return F.max(passes) <= limit * F.min(passes)

    return condition


def mix_sources(
    docs: DataFrame,
    max_repeats: float = 2.0,
    entropy: float | None = None,
    budget: float | None = None,
    tokens: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """``docs`` repeated or thinned so that sources get tempered weights.

    The exponent is the smallest that keeps every source within ``max_repeats`` passes for each
    pass over the least read one, or, if given, the one that brings the mix to ``entropy``.
    ``budget`` is the total of ``tokens`` to hand out (default measure: bytes of text); by default it
    is the least that reads every source once, so no document is lost.

    Returns the columns of ``docs`` and, in place of columns of these names, ``pass`` (from 0)
    and ``block``: reading by pass and block gives the mix in random order. A NULL source is a
    source of its own; a source without any text gets one pass. An empty table gives no rows.
    """
    rest = [c for c in docs.columns if c not in ("pass", "block")]
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    thin = stored(docs.select("source", place.alias("place"), (text_bytes(F.col("text")) if tokens is None else tokens.cast("double")).alias("tokens")), "places")
    totals = thin.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    whole = thin.agg(F.sum("tokens")).first()[0] or 1.0
    sources = stored(totals.where("tokens > 0").withColumn("share", F.col("tokens") / whole), "sources")
    exponent = bisect_exponent(sources, repeats_at_most(max_repeats) if entropy is None else entropy_at_most(entropy))

    raised = F.pow("share", F.lit(exponent))
    scale = sources.agg(F.sum(raised), F.max(F.col("tokens") / raised)).first()
    per_weight = (scale[1] if budget is None else budget / scale[0]) if scale[0] else 0.0
    passes = sources.select("source", "tokens", F.round(raised * per_weight / F.col("tokens"), 9).alias("passes"))
    cut = passes.select("source", F.floor("passes").alias("full"), ((F.col("passes") % 1) * F.col("tokens")).alias("left"), F.lit(0).cast("long").alias("prefix"))
    # Narrow the last, partial pass from blocks to blocks within a block: after each level
    # `prefix` is the number of whole blocks that the budget pays for, in the finest unit so far.
    unsigned = F.shiftrightunsigned(F.col("place"), 64 - BLOCK_BITS * LEVELS)
    for level in range(1, LEVELS + 1):
        block = F.shiftright(unsigned, BLOCK_BITS * (LEVELS - level))
        inside = thin.withColumn("block", block).join(
            cut.select(F.col("source").alias("of"), "prefix"),
            F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("block", BLOCK_BITS) == F.col("prefix")),
        )
        upto = Window.partitionBy("source").orderBy("block")
        sums = inside.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).withColumn("upto", F.sum("tokens").over(upto))
        paid = (
            sums.withColumnRenamed("source", "of")
            .join(cut.select("source", "left"), F.col("of").eqNullSafe(F.col("source")))
            .groupBy("of")
            .agg(
                F.min(F.when(F.col("upto") > F.col("left"), F.col("block"))).alias("next"),
                F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))).alias("spent"),
            )
        )
        cut = stored(
            cut.join(paid, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source",
                "full",
                (F.col("left") - F.coalesce("spent", F.lit(0.0))).alias("left"),
                F.coalesce("next", F.shiftleft(F.col("prefix") + 1, BLOCK_BITS) - 1).alias("prefix"),
            ),
            "cut",
        )
    plan = cut.select(F.col("source").alias("_source"), "full", "prefix")
    copies = F.coalesce(F.col("full") + F.when(unsigned < F.col("prefix"), 1).otherwise(0), F.lit(1))
    return (
        docs.select(*rest, place.alias("place"))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("_copies", copies.cast("int"))
        .where("_copies > 0")
        .select(*rest, "place", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("pass"))
        .select(*rest, "pass", F.shiftrightunsigned(F.xxhash64("place", "pass"), 64 - BLOCK_BITS).alias("block"))
    )
