"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their components tell most about them, and the signs
are packed into codes. A code is cut into bytes, and each byte is indexed. Codes within a
Hamming radius r differ in at most r / (number of bytes) bits in some byte, so probing the
bytes that near reaches every code in the radius. Their vectors are then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BYTES = 16
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 8_192


def learn_codes(sample: np.ndarray, k: int, recall: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Centre, rotation and radius for codes of 8 * BYTES bits from sample vectors.

    The rotation alternates between the signs of the rotated sample and the rotation that fits
    them best. The radius holds ``recall`` of the ``k`` nearest neighbours within the sample.
    """
    rng = np.random.default_rng(5)
    centre, dims = sample.mean(axis=0), sample.shape[1]
    rotations = []
    while sum(r.shape[1] for r in rotations) < 8 * BYTES:
        rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        for _ in range(20):
            u, _, v = np.linalg.svd((sample - centre).T @ np.sign((sample - centre) @ rotation))
            rotation = u @ v
        rotations.append(rotation)
    rotation = np.concatenate(rotations, axis=1)[:, : 8 * BYTES]
    codes = packed_codes(sample, centre, rotation)
    probes = rng.choice(len(sample), min(500, len(sample)), replace=False)
    distances = []
    for i in probes:
        scores = sample @ sample[i]
        scores[i] = -np.inf
        near = np.argsort(-scores)[: min(k, len(sample) - 1)]
        distances.extend(np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1))
    return centre, rotation, int(np.quantile(distances, recall)) if distances else 8 * BYTES


def packed_codes(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits((vectors - centre) @ rotation > 0, axis=1)


class ByteIndex:
    """Codes filed under each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(codes[self.order[:, b], b], np.arange(257)) for b in range(codes.shape[1])])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The numbers of all codes within ``radius`` bits of ``code``."""
        seen = np.zeros(len(self.codes), bool)
        reach = radius // len(code)
        for b, value in enumerate(code):
            for near in np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8) ^ value) <= reach):
                seen[self.order[self.starts[b, near] : self.starts[b, near + 1], b]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, sample_rows: int = 10_000
) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product.

    Both need vec_id and embedding. Returns query_id, rank (from 1), vec_id and score (the inner
    product in double precision), nearest first and ties by vec_id; a row with the query's own
    id is no neighbour. Where the radius holds fewer than ``k`` rows of a block, the whole block
    is compared. Vectors that are NULL, zero, hold NULL or a value that isn't finite, or differ
    in length from most, take no part, nor do rows without vec_id.

    Codes and radius are learned from at most ``sample_rows`` rows; every row is indexed and
    searched. Rows and queries meet in blocks of bounded size, so the work is their product.
    """

    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding")
        fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
        return df.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), values.cast("array<double>").alias("vector"))

    rows, asked = usable(vectors), usable(queries)
    sizes = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dims").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (df.where(F.size("vector") == sizes["dims"]) for df in (rows, asked))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toPandas()["vector"]
    centre, rotation, radius = learn_codes(np.stack(sample), k, recall)
    row_blocks = max(-(-sizes["n"] // BLOCK_ROWS), min(12, -(-sizes["n"] // 1024)))
    query_blocks = -(-asked.count() // BLOCK_QUERIES) or 1

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if asked.num_rows and rows.num_rows:
            table = lambda t: t.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1)
            ids, found, wanted = rows.column("vec_id").to_numpy(), table(rows), table(asked)
            index = ByteIndex(packed_codes(found, centre, rotation))
            for query_id, vector, code in zip(asked.column("vec_id").to_pylist(), wanted, packed_codes(wanted, centre, rotation), strict=True):
                near = index.within(code, radius)
                near = near[ids[near] != query_id]
                if len(near) < k:
                    near = np.flatnonzero(ids != query_id)
                # Summed row by row, so equal vectors have equal scores.
                scores = (found[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                out[0].extend([query_id] * len(best))
                out[1].extend(ids[near[best]])
                out[2].extend(scores[best])
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")).withColumn("r", every(row_blocks))
    rows = rows.withColumn("r", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int")).withColumn("q", every(query_blocks))
    best = asked.groupBy("q", "r").cogroup(rows.groupBy("q", "r")).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
