"""Partition counts, order-insensitive partition fingerprints and snapshot comparison.

A fingerprint is computed where the data lives: every row is digested (MD5 of a
canonical, column-order-free encoding that skips run stamps), and the digests of a
partition are combined by exact sums, which merge map-side and do not depend on row
order or file layout. Repeating a row changes the sums; so does changing any value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.functions.hashing import digest_sums, digest_text, row_digest
from indicata.sources.lake import read_folder

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_counts(df: DataFrame, by: Sequence[str], count_col: str = "linhas") -> DataFrame:
    """Row count per partition value."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_col))


def partition_label(label: str | None, by: Sequence[str]) -> Column:
    """Partition name as a directory path, e.g. ``indicador_uf/ano=2024``; NULL values
    use Hive's default partition name, as on disk."""
    parts = [
        F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(DEFAULT_PARTITION))) for c in by
    ]
    head = [F.lit(label)] if label else []
    return F.concat_ws("/", *head, *parts)


def partition_fingerprint(
    df: DataFrame, by: Sequence[str], exclude: Sequence[str] = (), label: str | None = None
) -> DataFrame:
    """Per partition: ``particao``, ``n_linhas`` and the text digest ``hash_negocio``."""
    skip = set(exclude) | set(by)
    digested = df.select(*by, row_digest(df, sorted(skip)).alias("_d"))
    agg = digested.groupBy(*by).agg(F.count(F.lit(1)).alias("n_linhas"), *digest_sums(F.col("_d")))
    return agg.select(
        partition_label(label, by).alias("particao"),
        "n_linhas",
        digest_text(F.col("n_linhas"), F.col("_digest_hi"), F.col("_digest_lo")).alias("hash_negocio"),
    )


def folder_fingerprint(
    spark: SparkSession, tables: Mapping[str, str], by: Mapping[str, Sequence[str]], exclude: Sequence[str] = ()
) -> DataFrame:
    """Fingerprints of every partition directory of several stored tables. ``tables``
    maps a label to a folder, ``by`` the label to its partition columns (as discovered
    from the directory names). A folder without data files has no partitions."""
    parts = []
    for label, path in tables.items():
        stored = read_folder(spark, path)
        if stored is not None:
            parts.append(partition_fingerprint(stored, by[label], exclude, label))
    if not parts:
        return spark.createDataFrame([], "particao string, n_linhas bigint, hash_negocio string")
    return reduce(DataFrame.unionByName, parts)


def snapshot_diff(a: DataFrame, b: DataFrame, suffix_a: str = "_a", suffix_b: str = "_b") -> DataFrame:
    """Compare two fingerprints by partition. A partition is unchanged only when it is
    on both sides with equal count and digest; the verdict is never NULL."""
    left = a.select("particao", F.col("n_linhas").alias(f"n_linhas{suffix_a}"), F.col("hash_negocio").alias(f"hash{suffix_a}"))
    right = b.select("particao", F.col("n_linhas").alias(f"n_linhas{suffix_b}"), F.col("hash_negocio").alias(f"hash{suffix_b}"))
    joined = left.join(right, ["particao"], "full_outer")
    same = (F.col(f"n_linhas{suffix_a}") == F.col(f"n_linhas{suffix_b}")) & (
        F.col(f"hash{suffix_a}") == F.col(f"hash{suffix_b}")
    )
    return joined.select(
        "particao",
        f"n_linhas{suffix_a}",
        f"n_linhas{suffix_b}",
        f"hash{suffix_a}",
        f"hash{suffix_b}",
        F.coalesce(same, F.lit(False)).alias("idempotente"),
    )
