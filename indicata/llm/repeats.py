"""Removal of long byte strings that occur more than once in a corpus.

A window is a run of ``length`` bytes. In each window the 16 bytes whose hash is smallest are its
seed; equal windows have it at the same place. On the longer side of the seed lies at least half of
the window, and these bytes together with the seed are the window's anchor. Equal windows meet
under one anchor, while a common phrase with other text around it doesn't bring strings together.
Neighbouring windows mostly share an anchor and travel as one string. Strings whose anchor occurs
once hold no repeated window. The others are sorted by anchor into shards of little more than a megabyte; a suffix
array per shard finds the repeated windows. An anchor that lies in several shards is merged
by binary search of each shard's windows in those of the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.shingles import PIECE_BYTES, mixed, text_pieces
from indicata.llm.storage import discard, result_of, stored, working_tables
from indicata.llm.suffixes import prints_at, repeated_windows, window_prints, words_at

SEED = 16
SHARD_BYTES = 1_300_000
# An anchor of so many runs has about two million windows.
RUNS_PER_SLICE = 1 << 13
_U = np.uint64
_POSITION = _U((1 << 26) - 1)


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: first window, number, anchor's hash.

    ``ends`` has for each byte the end of its document; windows never cross documents.
    """
    side = (length - SEED) // 2
    grams = len(data) - SEED + 1
    words = words_at(data)
    hashes = mixed(words[:grams] ^ mixed(words[8 : 8 + grams]))
    least = (hashes & ~_POSITION) | np.arange(grams, dtype=_U)
    span, width = 1, length - SEED + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: -(width - span)], least[width - span :])
    window = np.flatnonzero(np.arange(length, len(data) + 1) <= ends[: len(data) - length + 1])
    anchor = (least[window] & _POSITION).astype(np.int64)
    anchor -= np.where(anchor - window >= side, side, 0)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1))) if len(window) else window
    return window[new], np.diff(np.append(new, len(window))), prints_at(words, anchor[new], side + SEED).view(np.int64)


def _ranges(starts: np.ndarray) -> bytes:
    """Ascending numbers as runs: the first and the last of each, as 32-bit integers."""
    new = np.flatnonzero(np.append(True, np.diff(starts) > 1))
    return np.stack([starts[new], starts[np.append(new[1:], len(starts)) - 1]], axis=1).astype(np.int32).tobytes()


def _find_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, starts in text_pieces(batch.column(2)):
                sizes = np.diff(np.append(starts, len(data)))
                ends = np.repeat(starts + sizes, sizes)
                # One long document is searched in parts as well.
                for cut in range(0, max(len(data) - length + 1, 0), PIECE_BYTES):
                    part = data[cut : cut + PIECE_BYTES + length - 1]
                    first, n, anchor = anchored_runs(part, ends[cut : cut + len(part)] - cut, length)
                    owner = np.searchsorted(starts, first + cut, "right") - 1
                    at = pa.array(owner + row)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(at), batch.column(1).take(at), pa.array(first + cut - starts[owner]), pa.array(n), pa.array(anchor)],
                        names=["doc_id", "print", "start", "n", "anchor"],
                    )

    return run


def _cut_strings(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints, texts, runs = (batch.column(i) for i in range(4))
            rows, out = [], []
            for row, own in enumerate(runs.to_pylist()):
                text = texts[row].as_buffer()
                for r in own:
                    string = text[r["start"] : r["start"] + r["n"] + length - 1].to_pybytes()
                    rows.append(row)
                    out.append((r["start"], r["anchor"], r["times"], hashlib.blake2b(string, digest_size=16).digest(), string))
                if len(out) > 20_000 or row == len(runs) - 1 and out:
                    start, anchor, times, name, string = zip(*out, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(rows)), prints.take(pa.array(rows)), pa.array(start, pa.int64()), pa.array(anchor, pa.int64()), pa.array(times, pa.int64()), pa.array(name, pa.binary()), pa.array(string, pa.binary())],
                        names=["doc_id", "print", "start", "anchor", "times", "name", "string"],
                    )
                    rows, out = [], []

    return run


FOUND = "anchor long, name binary, starts binary, slice int, shard long, windows binary, places binary, names array<binary>"


def _search_shards(length: int, shard_bytes: int):
    """Suffix arrays over the strings of a partition sorted by anchor.

    A row with ``starts`` lists the repeated windows of one string, as runs. A row with ``windows``
    has the sorted fingerprints of one shard for an anchor that other shards may hold as well.
    The more often an anchor occurs, the more slices its fingerprints are cut into, so that the
    merged slices keep their size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        kept: list[tuple[int, bytes, bytes, int, int]] = []
        size, opened = 0, True
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                full = size + len(row[2]) > shard_bytes
                if kept and (full and row[0] != kept[-1][0] or size + len(row[2]) > 3 * shard_bytes // 2):
                    goes_on = row[0] == kept[-1][0]
                    yield search(kept, shard, opened, goes_on)
                    shard, kept, size, opened = shard + 1, [], 0, goes_on
                kept.append(row)
                size += len(row[2])
        if kept:
            yield search(kept, shard, opened, True)

    def search(rows: list, shard: int, first_open: bool, last_open: bool) -> pa.RecordBatch:
        anchors, names, strings, copies, times = zip(*rows, strict=True)
        out: dict[str, list] = {k: [] for k in ("anchor", "name", "starts", "slice", "shard", "windows", "places", "names")}

        def add(**row) -> None:
            for k, values in out.items():
                values.append(row.get(k))

        anchors = np.array(anchors)
        lone = np.ones(len(rows), bool)
        lone[1:] &= anchors[1:] != anchors[:-1]
        lone[:-1] &= anchors[1:] != anchors[:-1]
        shared = np.zeros(len(rows), bool)
        shared |= (anchors == anchors[0]) & first_open
        shared |= (anchors == anchors[-1]) & last_open
        for i in np.flatnonzero(np.array(copies) > 1):
            add(anchor=anchors[i], name=names[i], starts=np.array([0, len(strings[i]) - length], np.int32).tobytes())
        # A lone string can still hold a window twice.
        wanted = np.flatnonzero(~lone | (np.array(copies) == 1) | shared)
        chosen = [strings[i] for i in wanted]
        if chosen:
            owner, start, repeated = repeated_windows(chosen, length)
            hit = np.flatnonzero(repeated & (np.array(copies)[wanted[owner]] == 1))
            hit = hit[np.argsort(owner[hit], kind="stable")]
            for part in np.split(hit, np.flatnonzero(np.diff(owner[hit])) + 1):
                if len(part):
                    i = wanted[owner[part[0]]]
                    add(anchor=anchors[i], name=names[i], starts=_ranges(np.sort(start[part])))
            edge = np.flatnonzero(shared[wanted[owner]])
            for anchor in np.unique(anchors[wanted[owner[edge]]]) if len(edge) else ():
                own = edge[anchors[wanted[owner[edge]]] == anchor]
                prints = window_prints(chosen, owner[own], start[own], length)
                order = np.argsort(prints)
                prints, own = prints[order], own[order]
                bits = (times[wanted[owner[own[0]]]] // RUNS_PER_SLICE).bit_length()
                cuts = np.searchsorted(prints, np.arange(1, 1 << bits, dtype=_U) << _U(64 - bits)) if bits else []
                for k, (p, o) in enumerate(zip(np.split(prints, cuts), np.split(own, cuts), strict=True)):
                    if len(p):
                        used, place = np.unique(owner[o], return_inverse=True)
                        add(anchor=anchor, slice=k, shard=shard, windows=p.tobytes(), places=np.stack([place, start[o]]).astype(np.int32).tobytes(), names=[names[wanted[u]] for u in used])
        return pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [("anchor", pa.int64()), ("name", pa.binary()), ("starts", pa.binary()), ("slice", pa.int32()), ("shard", pa.int64()), ("windows", pa.binary()), ("places", pa.binary()), ("names", pa.list_(pa.binary()))]
            ),
        )

    return run


def _merge_shards(parts: pa.Table) -> pa.Table:
    """Windows of an anchor that several shards hold, found by binary search."""
    anchors, found_names, starts = [], [], []
    if parts.num_rows > 1:
        windows = [np.frombuffer(w, _U) for w in parts.column("windows").to_pylist()]
        # Each shard counts once per distinct window.
        merged = np.sort(np.concatenate([np.unique(w) for w in windows]))
        for w, places, names, anchor in zip(windows, *(parts.column(c).to_pylist() for c in ("places", "names", "anchor")), strict=True):
            elsewhere = np.searchsorted(merged, w, "right") - np.searchsorted(merged, w, "left") > 1
            place, start = np.frombuffer(places, np.int32).reshape(2, -1)[:, elsewhere]
            for i in np.unique(place):
                anchors.append(anchor)
                found_names.append(names[i])
                starts.append(_ranges(np.sort(start[place == i])))
    return pa.table({"anchor": pa.array(anchors, pa.int64()), "name": pa.array(found_names, pa.binary()), "starts": pa.array(starts, pa.binary())})


def _spans(length: int, gap: int):
    """Per document the bytes covered by its repeated windows, as maximal runs. A window joins
    the run before it if it starts at most ``gap`` bytes after the last one there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for own in batch.column(2).to_pylist():
                runs = np.concatenate([np.frombuffer(s, np.int32).astype(np.int64).reshape(-1, 2) + r["start"] for r in own for s in r["starts"]])
                first, last = runs[np.argsort(runs[:, 0], kind="stable")].T
                reach = np.maximum.accumulate(last)
                new = np.flatnonzero(np.append(True, first[1:] - reach[:-1] > gap))
                ends = reach[np.append(new[1:], len(first)) - 1]
                spans.append([{"start": int(a), "end": int(b) + length} for a, b in zip(first[new], ends, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "print", "spans"],
            )

    return run


SPANS = "array<struct<start: bigint, end: bigint>>"


def repeated_spans(docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES, joined: bool = True) -> DataFrame:
    """Byte spans of texts covered by a string of ``length`` bytes that also starts elsewhere.

    ``docs`` needs doc_id and text. Returns doc_id, print (a hash of the text) and spans, for
    documents that have any. Documents with the same id and text have one row. Strings that
    only overlap or touch make one span if ``joined``, else a span each.
    """
    with working_tables(docs.sparkSession):
        return result_of(_repeated(docs, length, shard_bytes, length if joined else 1), "repeated-spans")


def _repeated(docs: DataFrame, length: int, shard_bytes: int, gap: int) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"), F.col("text").cast("binary").alias("text"))
    runs = stored(
        rows.where(F.octet_length("text") >= length).mapInArrow(_find_runs(length), "doc_id long, print long, start long, n long, anchor long"), "runs"
    )
    # Stored, as Spark splits the rows of a common anchor only between plain tables.
    repeated = stored(runs.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"), "anchors")
    own = (
        runs.join(repeated, "anchor")
        .groupBy("doc_id", "print")
        .agg(F.collect_set(F.struct("start", "n", "anchor", "times")).alias("runs"))
    )
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["print"] == b["print"])
    strings = stored(
        rows.join(own.hint("shuffle_hash"), same(rows, own))
        .select(rows["doc_id"], rows["print"], "text", "runs")
        .mapInArrow(_cut_strings(length), "doc_id long, print long, start long, anchor long, times long, name binary, string binary"),
        "strings",
    )
    discard(runs, repeated)
    found = stored(
        strings.groupBy("anchor", "name", "string")
        .agg(F.count("*").alias("copies"), F.max("times").alias("times"))
        .repartitionByRange("anchor", "name")
        .sortWithinPartitions("anchor", "name")
        .mapInArrow(_search_shards(length, shard_bytes), FOUND),
        "found",
    )
    merged = found.where("windows IS NOT NULL").groupBy("anchor", "slice").applyInArrow(_merge_shards, "anchor long, name binary, starts binary")
    hits = stored(
        found.where("starts IS NOT NULL")
        .select("anchor", "name", "starts")
        .union(merged)
        .groupBy("anchor", "name")
        .agg(F.collect_set("starts").alias("starts")),
        "hits",
    )
    discard(found)
    return (
        strings.select("doc_id", "print", "start", "anchor", "name")
        .distinct()
        .join(hits, ["anchor", "name"])
        .groupBy("doc_id", "print")
        .agg(F.collect_list(F.struct("start", "starts")).alias("found"))
        .mapInArrow(_spans(length, gap), f"doc_id long, print long, spans {SPANS}")
    )


def _long_spans(text: pa.Buffer, spans: list[dict], length: int, words: int) -> list[dict]:
    """The spans of at least ``length`` bytes or ``words`` words; those that touch are joined."""
    long: list[dict] = []
    for s in spans:
        start, end = s["start"], s["end"]
        if end - start >= length or len(text[start:end].to_pybytes().split()) >= words:
            if long and start <= long[-1]["end"]:
                long[-1]["end"] = end
            else:
                long.append({"start": start, "end": end})
    return long


def without_repeats(docs: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """``docs`` with ``kept`` (the bytes of its text outside repeated spans) and ``spans``.

    A repeated string goes if it has ``length`` bytes or, if given, ``words`` words, however
    short these are.

    Texts are judged as UTF-8 bytes on the input; every copy of a repeated string goes, the
    first included. A NULL text is empty. Rows that repeat a doc_id are separate documents.
    Columns of ``docs`` named kept or spans are replaced.
    """
    # So many words have at least one byte each and one between them.
    shortest = length if words is None else max(SEED, min(length, 2 * words - 1))
    found = repeated_spans(docs, shortest, joined=words is None)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, cuts = [], batch.column("spans").to_pylist()
            for row, text in enumerate(batch.column("kept")):
                whole = text.as_buffer()
                if words is not None:
                    cuts[row] = _long_spans(whole, cuts[row], length, words)
                if spans := cuts[row]:
                    edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(whole)]
                    kept.append(b"".join(whole[a:b].to_pybytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
                else:
                    kept.append(text.as_py())
            at, kind = batch.schema.get_field_index("spans"), batch.schema.field("spans").type
            batch = batch.set_column(at, "spans", pa.array(cuts, kind))
            yield batch.set_column(batch.schema.get_field_index("kept"), "kept", pa.array(kept, pa.binary()))

    rest = [c for c in docs.columns if c not in ("kept", "spans")]
    spans = found.select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), "spans").hint("shuffle_hash")
    joined = (
        docs.select(*rest)
        .join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_print")), "left")
        .select(*rest, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("kept"), F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
    )
    return joined.mapInArrow(cut, joined.schema)
