"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.storage import result_of, stored, working_tables


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) the smallest node it can reach: (node, component).

    In each pass every node joins the neighbour that comes first in a random order, and the
    graph shrinks to the joined nodes; the number of passes grows with the logarithm of the
    longest chain. Self-links are allowed, NULL ends are ignored.
    """
    with working_tables(links.sparkSession):
        return result_of(_components(links), "components")


def _components(links: DataFrame) -> DataFrame:
    pairs = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).dropna()
    edges = stored(pairs.union(pairs.select("b", "a")).distinct(), "links")
    joined = None
    for turn in range(200):
        own, other = (F.min(F.struct(F.xxhash64(F.lit(turn), c).alias("order"), F.col(c).alias("node"))) for c in ("a", "b"))
        to = stored(edges.groupBy("a").agg(F.least(own, other)["node"].alias("to")), "joined")
        joined = (
            to.withColumnRenamed("a", "node")
            if joined is None
            else joined.withColumnRenamed("to", "a").join(to, "a", "left").select("node", F.coalesce("to", "a").alias("to"))
        )
        edges = stored(
            edges.join(to, "a")
            .select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(to, "a")
            .select(F.col("x").alias("a"), F.col("to").alias("b"))
            .where("a != b")
            .distinct(),
            "links",
        )
        if edges.isEmpty():
            break
    joined = stored(joined, "joined")
    smallest = joined.groupBy("to").agg(F.min("node").alias("component"))
    return joined.join(smallest, "to").select("node", "component")
