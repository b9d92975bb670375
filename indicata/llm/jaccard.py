"""Near duplicates by exact Jaccard similarity of word shingles.

Two texts that are similar enough share one of their rarest shingles, so shingles lead to
the pairs worth a look. Copies are first joined to one document of their group. What is
left is answered by a token-group matrix: per shingle, the documents fall into groups of
known copies, each group stores the union of its members' tokens (as counts per token
class), the overlap of two groups is bounded from the unions, and only groups that could
hold a similar pair are opened. The holders of a very common shingle are first split into
blocks of bounded size, and only pairs of blocks that could hold a similar pair meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.llm.components import connected_components
from indicata.llm.shingles import mixed, shingle_sets
from indicata.llm.storage import discard, result_of, stored, working_tables

CLASSES = 64
# Most members of a group in the token-group matrix.
GROUP = 512
# Most documents in a block of a shingle's holders, a power of two.
BLOCK = 4096
COUNTED = np.uint64(int(0.3 * 2**64))
MANY = np.uint16(65535)


def common_shingles(docs: DataFrame, words: int, text_bytes: int) -> tuple[np.ndarray, int]:
    """Leading bits of the hashes of shingles that very many texts hold, and the shift that
    takes a hash to these bits. Only the lowest 30 % of hashes are counted.

    A shingle is common if at least eight texts hold it and it makes up one in about four
    million of the counted ones. That bounds the answer to some ten million values for any
    corpus. Counts are exact over all texts, but for hashes with equal leading bits: each task
    sends its distinct values, cut into ranges that are counted independently.
    """
    range_bits = max(3, (text_bytes >> 24).bit_length())
    shift = 32 - range_bits
    least = max(8, text_bytes // 20 >> 22)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(waiting) >> np.uint64(shift), return_counts=True)
            parts, firsts = np.unique(tokens >> np.uint64(32), return_index=True)
            cut = list(zip(np.split(tokens.astype(np.uint32), firsts[1:]), np.split(counts, firsts[1:]), strict=True))
            return pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(parts.astype(np.int64)),
                    "single": pa.array([t[c == 1].tobytes() for t, c in cut], pa.binary()),
                    "repeated": pa.array([t[c > 1].tobytes() for t, c in cut], pa.binary()),
                    "counts": pa.array([c[c > 1].astype(np.int64).tobytes() for t, c in cut], pa.binary()),
                }
            )

        for batch in batches:
            for tokens in shingle_sets(batch.column(0), words):
                waiting.append(tokens[: np.searchsorted(tokens, COUNTED)].copy())
                size += len(waiting[-1])
                if size > 2_000_000:
                    yield flush()
                    waiting, size = [], 0
        if size:
            yield flush()

    def common(parts: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(parts.column(name).to_pylist()), kind)
        single, repeated = joined("single", np.uint32), joined("repeated", np.uint32)
        tokens = np.concatenate([single, repeated])
        counts = np.concatenate([np.ones(len(single), np.int64), joined("counts", np.int64)])
        order = np.argsort(tokens)
        tokens, counts = tokens[order], counts[order]
        firsts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        often = tokens[firsts][np.add.reduceat(counts, firsts) >= least].astype(np.int64)
        return pa.table({"token": often | parts.column("part")[0].as_py() << 32})

    found = (
        docs.select("text")
        .mapInArrow(count, "part long, single binary, repeated binary, counts binary")
        .groupBy("part")
        .applyInArrow(common, "token long")
        .toPandas()["token"]
    )
    return np.sort(found.to_numpy(np.int64).view(np.uint64)), shift


def _profiles(docs: DataFrame, words: int, percent: int, common: np.ndarray, shift: int) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, the rarest shingles of which a
    similar document must share one, and its shingles counted by class."""
    known = docs.sparkSession.sparkContext.broadcast(common)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = known.value
        for batch in batches:
            sizes, high, low, rare, classes = [], [], [], [], []
            for tokens in shingle_sets(batch.column(1), words):
                n = len(tokens)
                sizes.append(n)
                high.append(int(mixed(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
                low.append(int(tokens.sum(dtype=np.uint64).view(np.int64)))
                least = n - -(-percent * n // 100) + 1 if n else 0
                if len(common) and n:
                    leading = tokens >> np.uint64(shift)
                    often = common[np.minimum(np.searchsorted(common, leading), len(common) - 1)] == leading
                    tokens = np.concatenate([tokens[~often], tokens[often]])
                rare.append(tokens[:least].view(np.int64))
                counts = np.bincount((tokens & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES)
                classes.append(np.minimum(counts, MANY).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int32()),
                    pa.array(high, pa.int64()),
                    pa.array(low, pa.int64()),
                    pa.array(rare, pa.list_(pa.int64())),
                    pa.array(classes, pa.binary()),
                ],
                names=["doc_id", "n", "high", "low", "rare", "classes"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n int, high long, low long, rare array<long>, classes binary"
    )


def _folded(a: bytes, b: bytes) -> int:
    """An upper bound of the common tokens of two sets, from their counts by token class. Sets
    of different size have different numbers of classes; the finer counts are added up."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    if (x == 255).any() or (y == 255).any():
        return 1 << 40
    return int(np.minimum(x, y.reshape(-1, len(x)).sum(axis=0)).sum())


def _likely(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The pairs (a, b) that may be similar by their sets' counts per token class, about one
    byte a shingle, and the shingle sets of all their documents."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(1), words))
            counts = []
            for tokens in found:
                classes = 1 << len(tokens).bit_length() - 1
                own = np.bincount((tokens & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
                counts.append(np.minimum(own, 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in found], pa.int32()), pa.array([t.view(np.int64) for t in found], pa.list_(pa.int64())), pa.array(counts, pa.binary())],
                names=["node", "n", "tokens", "counts"],
            )

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n, m, x, y = (c.to_pylist() for c in batch.columns)
            near = [(100 + percent) * _folded(x[i], y[i]) >= percent * (n[i] + m[i]) for i in range(len(a))]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    known = stored(
        texts.join(wanted.hint("shuffle_hash"), "node", "left_semi").mapInArrow(sets, "node long, n int, tokens array<long>, counts binary"), "shingles"
    )
    ends = [known.select(*(F.col(c).alias(f"{c}_{end}" if c != "node" else end) for c in known.columns)) for end in ("a", "b")]
    likely = (
        pairs.join(ends[0], "a")
        .join(ends[1], "b")
        .where("100 * least(n_a, n_b) >= " + f"{percent} * greatest(n_a, n_b)")
        .select("a", "b", "n_a", "n_b", "counts_a", "counts_b")
        .mapInArrow(possible, "a long, b long")
    )
    return stored(likely, "likely"), known.select("node", "tokens")


def _similar(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (
        pairs.join(known.toDF("a", "tokens_a"), "a")
        .join(known.toDF("b", "tokens_b"), "b")
        .where(100 * both >= percent * (F.size("tokens_a") + F.size("tokens_b") - both))
        .select("a", "b")
    )


def _pairs_within(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs i < j < ends[i] of row numbers, a bounded number at a time."""
    per = ends - np.arange(len(ends)) - 1
    upto = np.cumsum(per)
    row = 0
    while row < len(ends):
        stop = max(row + 1, int(np.searchsorted(upto, (upto[row - 1] if row else 0) + 2_000_000)))
        own = per[row:stop]
        i = np.repeat(np.arange(row, stop), own)
        j = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + i + 1
        yield i, j
        row = stop


def _overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An upper bound of the common tokens from counts by class."""
    least = np.minimum(a, b)
    return np.where((least == MANY).any(axis=1), 1 << 40, least.sum(axis=1, dtype=np.int64))


def _open_groups(percent: int):
    """Per shingle, compare groups of known copies by their unions and open those that may
    hold a similar pair; returns the candidate pairs of documents in different groups.

    A pair counts where its first common shingle is looked at. So it is passed over if the
    shingle comes too late in either document for that, or follows another common one.
    Documents on side 1 are compared with those on side 2 only, documents on side 0 with all."""

    def search(token: np.ndarray, group: np.ndarray, node: np.ndarray, n: np.ndarray, classes: np.ndarray, place: np.ndarray, before: np.ndarray, side: np.ndarray) -> Iterator[np.ndarray]:
        new = np.append(True, (token[1:] != token[:-1]) | (group[1:] != group[:-1]) | (side[1:] != side[:-1]))
        member = np.arange(len(token)) - np.maximum.accumulate(np.where(new, np.arange(len(token)), 0))
        firsts = np.flatnonzero(member % GROUP == 0)
        sizes = np.diff(np.append(firsts, len(token)))
        union = np.maximum.reduceat(classes, firsts)
        smallest, largest = np.minimum.reduceat(n, firsts), np.maximum.reduceat(n, firsts)
        for g, h in _pairs_within(np.searchsorted(token[firsts], token[firsts], "right")):
            fit = (100 * largest[g] >= percent * smallest[h]) & (100 * largest[h] >= percent * smallest[g])
            fit &= group[firsts[g]] != group[firsts[h]]
            fit &= (side[firsts[g]] != side[firsts[h]]) | (side[firsts[g]] == 0)
            g, h = g[fit], h[fit]
            for at in range(0, len(g), 200_000):
                x, y = g[at : at + 200_000], h[at : at + 200_000]
                opened = (100 + percent) * _overlap(union[x], union[y]) >= percent * (smallest[x] + smallest[y])
                x, y = x[opened], y[opened]
                members = np.cumsum(sizes[x] * sizes[y])
                for part in np.split(np.arange(len(x)), np.flatnonzero(np.diff(members // 500_000)) + 1):
                    yield from members_of(x[part], y[part], firsts, sizes, node, n, classes, place, before)

    def members_of(x, y, firsts, sizes, node, n, classes, place, before) -> Iterator[np.ndarray]:
        per = sizes[x] * sizes[y]
        pair = np.repeat(np.arange(len(x)), per)
        k = np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)
        i, j = firsts[x[pair]] + k // sizes[y[pair]], firsts[y[pair]] + k % sizes[y[pair]]
        near = 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
        least = -(-percent * (n[i] + n[j]) // (100 + percent))
        near &= (place[i] <= n[i] - least) & (place[j] <= n[j] - least)
        for s in before:
            for t in before:
                near &= (s[i] != t[j]) | (s[i] == 0)
        i, j = i[near], j[near]
        near = (100 + percent) * _overlap(classes[i], classes[j]) >= percent * (n[i] + n[j])
        if near.any():
            yield np.unique(np.sort(np.stack([node[i[near]], node[j[near]]]), axis=0), axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch.column(0)[-1].as_py()
            cut = int(np.searchsorted(batch.column(0).to_numpy(), last))
            kept.append(batch.slice(0, cut))
            if cut:
                yield from found(kept)
                kept = []
            kept.append(batch.slice(cut))
        yield from found(kept)

    def found(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).combine_chunks() if parts else None
        if not table:
            return
        token, group, node, n = (table.column(i).to_numpy().astype(np.int64) for i in range(4))
        classes = np.frombuffer(b"".join(table.column(4).to_pylist()), np.uint16).reshape(-1, CLASSES)
        place, *before, side = (table.column(i).to_numpy().astype(np.int64) for i in (5, 6, 7, 8))
        seen = [p for p in search(token, group, node, n, classes, place, np.stack(before), side) if p.size]
        if seen:
            pairs = np.unique(np.sort(np.concatenate(seen, axis=1), axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return run


def _in_blocks(held: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``held``, holders of very common shingles, dealt out for comparison.

    Each shingle's holders are cut into blocks of at most ``size`` rows, in the order of their
    components. Blocks are joined by their unions, and those that may hold a similar pair of
    different components meet in a unit: a block alone (side 0) or two blocks (sides 1 and 2).
    """
    order = ["token", "component", "node"]
    dealt = held.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = stored(dealt.withColumn("block", F.shiftright(F.monotonically_increasing_id(), size.bit_length() - 1)), "blocks")

    def union(part: pa.Table) -> pa.Table:
        classes = np.frombuffer(b"".join(part.column("classes").to_pylist()), np.uint16).reshape(-1, CLASSES)
        component, n = (part.column(c).to_numpy().astype(np.int64) for c in ("component", "n"))
        first = part.select(["token", "block"]).slice(0, 1).to_pydict()
        ends = {"low": [component.min()], "high": [component.max()], "smallest": [n.min()], "largest": [n.max()]}
        return pa.table(first | ends | {"classes": [classes.max(axis=0).tobytes()]})

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, CLASSES) for c in ("classes_a", "classes_b"))
            near = (100 + percent) * _overlap(a, b) >= percent * batch.column("smallest").to_numpy()
            yield batch.select(["token", "a", "b"]).filter(pa.array(near))

    unions = stored(
        dealt.groupBy("token", "block").applyInArrow(union, "token long, block long, low long, high long, smallest long, largest long, classes binary"),
        "unions",
    )
    a, b = (unions.select("token", *(F.col(c).alias(f"{c}_{end}") for c in unions.columns[1:])) for end in ("a", "b"))
    units = (
        a.join(b, "token")
        .where("block_a <= block_b AND least(low_a, low_b) < greatest(high_a, high_b)")
        .where(f"100 * largest_a >= {percent} * smallest_b AND 100 * largest_b >= {percent} * smallest_a")
        .selectExpr("token", "block_a AS a", "block_b AS b", "smallest_a + smallest_b AS smallest", "classes_a", "classes_b")
        .mapInArrow(possible, "token long, a long, b long")
    )
    sides = units.selectExpr(
        "xxhash64(token, a, b) AS unit",
        "token",
        "inline(if(a = b, array(struct(a AS block, 0 AS side)), array(struct(a AS block, 1 AS side), struct(b AS block, 2 AS side))))",
    )
    return dealt.join(sides, ["token", "block"]).select("unit", *(c for c in held.columns if c != "token"), "side")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs doc_id and text; other columns are ignored. Returns per row of ``docs``:
    doc_id, n_shingles (size of its set of ``words``-word shingles) and component_id, the
    smallest doc_id it can reach by links, itself included. A NULL or blank text has no
    shingles and no links. Rows that repeat a doc_id count as linked; a row without doc_id
    belongs to the documents with an equal set, if any (else its component is NULL).
    """
    with working_tables(docs.sparkSession):
        return result_of(_linked(docs, words, percent), "similar-documents")


def _linked(docs: DataFrame, words: int, percent: int) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    profiles = stored(_profiles(rows, words, percent, *common_shingles(rows, words, size)), "profiles")
    sets = profiles.where("n > 0 AND doc_id IS NOT NULL").groupBy("high", "low").agg(F.min("doc_id").alias("node"))
    sets = stored(sets, "sets")
    first_rows = profiles.join(sets.withColumnRenamed("node", "doc_id"), ["high", "low", "doc_id"])
    first_rows = stored(first_rows.select("doc_id", "n", "rare", "classes"), "first-rows")
    members = stored(profiles.select("doc_id", "n", "high", "low"), "members")
    discard(profiles)
    by_token = Window.partitionBy("token")
    shared = stored(
        first_rows.select(F.col("doc_id").alias("node"), "n", F.posexplode("rare").alias("place", "token"))
        .withColumn("first", F.min("node").over(by_token))
        .withColumn("last", F.max("node").over(by_token))
        .where("first < last")
        .drop("last"),
        "shared",
    )
    texts = stored(
        rows.withColumnRenamed("doc_id", "node").join(shared.select("node").distinct().hint("shuffle_hash"), "node", "left_semi"), "texts"
    )
    leaders = shared.where("place < 4 AND node > first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    with working_tables(docs.sparkSession):
        links = result_of(_similar(*_likely(leaders, texts, words, percent), percent), "similar")
    groups = connected_components(links)

    placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = first_rows.select(F.col("doc_id").alias("node"), "classes", "rare")
    before = [F.coalesce(F.get("rare", F.col("place") - k), F.lit(0)).alias(f"before_{k}") for k in (1, 2)]
    described = lambda held: held.join(classes, "node").select("token", "component", "node", "n", "classes", "place", *before)
    common = F.broadcast(stored(shared.groupBy("token").count().where(F.col("count") > BLOCK).select("token"), "common"))
    apart = (
        placed.join(common, "token", "left_anti")
        .withColumn("first", F.min("component").over(by_token))
        .withColumn("last", F.max("component").over(by_token))
        .where("first < last")
    )
    pairs = (
        described(apart)
        .withColumn("side", F.lit(0))
        .repartition("token")
        .sortWithinPartitions("token", "component")
        .mapInArrow(_open_groups(percent), "a long, b long")
    )
    if not common.isEmpty():
        crowd = placed.join(common, "token", "left_semi")
        split = crowd.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        units = _in_blocks(described(crowd.join(F.broadcast(split.select("token")), "token", "left_semi")), BLOCK, percent)
        pairs = pairs.union(
            units.repartition("unit").sortWithinPartitions("unit", "side", "component").mapInArrow(_open_groups(percent), "a long, b long")
        )
    pairs = stored(pairs.distinct(), "pairs")
    discard(first_rows, shared)
    likely, known = _likely(pairs, texts, words, percent)
    discard(texts)
    # One pair per document first: what it joins needs no further comparison.
    more = stored(_similar(likely.groupBy("a").agg(F.min("b").alias("b")), known, percent), "similar")
    links = links.union(more)
    groups = connected_components(links)
    ends = [groups.toDF(end, f"component_{end}") for end in ("a", "b")]
    open_pairs = likely.join(ends[0], "a", "left").join(ends[1], "b", "left").where("component_a IS NULL OR component_b IS NULL OR component_a != component_b")
    links = links.union(_similar(open_pairs.select("a", "b"), known, percent))
    member = members.join(sets, ["high", "low"], "left")
    repeated = member.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.collect_set("node").alias("nodes")).where("size(nodes) > 1")
    same_id = repeated.select(F.explode("nodes").alias("a"), F.col("nodes")[0].alias("b"))
    components = connected_components(links.union(same_id))
    return member.join(components, "node", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "node", "doc_id").alias("component_id")
    )
