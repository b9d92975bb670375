"""Stored versions of a table that can be compared without reading all of their rows.

The rows of a version are dealt by their content into leaves, and the leaves into folders. A small
table beside them holds one digest per leaf. Two versions differ only in leaves with different
digests; only the folders of those are opened, and in their files, which are sorted by leaf, only
the row groups that can hold them.

Layout of a version::

    rows/_folder=<number>/
    digests/
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.functions.hashing import digest_sums, digest_text, row_digest
from indicata.sources.lake import read_folder

LEAF, FOLDER = "_leaf", "_folder"


def store_version(df: DataFrame, path: str, leaves: int = 4096, folders: int = 64) -> None:
    """Store ``df`` at ``path``. Versions to be compared need the same columns and numbers of leaves and folders.

    Changed rows are found in as many leaves as there are changes, so take more leaves (and row groups
    that fit them) the larger the table is. Rows of one key lie in different leaves; many copies
    of one row share a leaf, but not a task.
    """
    spark = df.sparkSession
    leaf = F.pmod(F.conv(F.substring(row_digest(df), 1, 12), 16, 10).cast("long"), F.lit(leaves)).cast("int")
    dealt = df.withColumn(LEAF, leaf).withColumn(FOLDER, F.pmod(F.col(LEAF), F.lit(folders)))
    dealt.hint("rebalance", FOLDER).sortWithinPartitions(FOLDER, LEAF).write.partitionBy(FOLDER).parquet(f"{path}/rows")
    stored = read_folder(spark, f"{path}/rows")
    if stored is None:
        stored = dealt.limit(0)
    digest = row_digest(stored, (LEAF, FOLDER)).alias("_d")
    sums = stored.select(LEAF, FOLDER, digest).groupBy(LEAF, FOLDER).agg(F.count(F.lit(1)).alias("n"), *digest_sums(F.col("_d")))
    digests = sums.select(LEAF, FOLDER, digest_text(F.col("n"), F.col("_digest_hi"), F.col("_digest_lo")).alias("digest"))
    digests.withColumn("shape", F.lit(f"{leaves} leaves in {folders} folders")).coalesce(1).write.parquet(f"{path}/digests")


def differing_leaves(spark: SparkSession, old: str, new: str) -> list[tuple[int, int]]:
    """(folder, leaf) of every leaf whose rows differ between two stored versions; at most as many as a
    version has leaves."""
    a, b = (spark.read.parquet(f"{path}/digests").withColumn("side", F.lit(side)) for side, path in enumerate((old, new)))
    both = a.unionByName(b)
    if both.select("shape").distinct().count() > 1:
        raise ValueError(f"{old} and {new} were stored with different numbers of leaves or folders")
    one_digest = (F.count(F.lit(1)) == 2) & (F.min("digest") == F.max("digest"))
    return [tuple(r) for r in both.groupBy(FOLDER, LEAF).agg(one_digest.alias("same")).where("NOT same").select(FOLDER, LEAF).collect()]


def open_leaves(spark: SparkSession, path: str, leaves: list[tuple[int, int]]) -> DataFrame | None:
    """The stored rows of some leaves of a version; None if it has no rows at all."""
    rows = read_folder(spark, f"{path}/rows")
    if rows is None:
        return None
    folders, own = sorted({f for f, _ in leaves}), sorted(leaf for _, leaf in leaves)
    return rows.where(F.col(FOLDER).isin(folders) & F.col(LEAF).isin(own)).drop(FOLDER, LEAF)


def row_differences(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Every distinct row that one of two stored versions holds more often, with ``copias``: how many more
    copies the new one has (negative: fewer).

    NULL equals NULL and NaN equals NaN. A changed row appears twice, as it was and as it is. Two
    empty versions give no rows and no columns but ``copias``.
    """
    leaves = differing_leaves(spark, old, new)
    sides = [(open_leaves(spark, path, leaves), copies) for path, copies in ((old, -1), (new, 1))]
    present = [rows.withColumn("copias", F.lit(copies)) for rows, copies in sides if rows is not None]
    if not present:
        return spark.createDataFrame([], "copias bigint")
    both = present[0] if len(present) == 1 else present[0].unionByName(present[1])
    columns = [c for c in both.columns if c != "copias"]
    return both.groupBy(*columns).agg(F.sum("copias").alias("copias")).where("copias != 0")
