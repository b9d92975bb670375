"""Row hashing: business-key hashes and order-insensitive content digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def record_hash(keys: Sequence[str], sep: str = "|") -> Column:
    """MD5 hex of the key columns as text joined by ``sep``; NULL parts are skipped.

    Skipping NULLs means ``(a, NULL, b)`` and ``(a, b, NULL)`` share a hash, so the hash
    identifies a record for lineage, not for deduplication (deduplicate on the keys).
    """
    return F.md5(F.concat_ws(sep, *[F.col(k).cast("string") for k in keys]))


def _as_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.BinaryType):
        return F.base64(c)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def row_digest(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """MD5 of a canonical encoding of the row.

    Columns are taken in name order (so column order does not matter), each written as
    its name, the length of its text and the text, with a distinct marker for NULL (so
    NULL differs from empty text and no two rows encode alike).
    """
    skip = set(exclude)
    parts = []
    for field in sorted(df.schema.fields, key=lambda f: f.name):
        if field.name in skip:
            continue
        text = _as_text(field)
        parts.append(
            F.concat(
                F.lit(field.name + "="),
                F.when(text.isNull(), F.lit("~")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)),
            )
        )
    return F.md5(F.concat_ws(";", *parts))


def digest_sums(digest: Column) -> list[Column]:
    """Aggregates that combine row digests independently of row order.

    Two 60-bit slices of each MD5 are summed as exact decimals. A sum (unlike XOR) does
    not cancel a repeated row, and it merges map-side, so hot partitions stay cheap.
    """
    hi = F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(digest, 16, 15), 16, 10).cast("decimal(38,0)")
    return [F.sum(hi).alias("_digest_hi"), F.sum(lo).alias("_digest_lo")]


def digest_text(count: Column, hi: Column, lo: Column) -> Column:
    """The final partition digest: MD5 of the row count and both digest sums."""
    return F.md5(F.concat_ws(":", count.cast("string"), hi.cast("string"), lo.cast("string")))
