"""Fill-in-the-middle examples from documents kept as piece tables.

A document is a list of pieces: descriptors (buffer, start, length) over its own text and over a
buffer of sentinels, neither of which ever changes. Cutting splits a descriptor, an arrangement puts
them in another order with sentinels between, and the inverse order gives the text back. Texts
are copied only when an output is written; hashes read piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.shingles import text_pieces

SENTINELS = b"<P><S><M>"
TEXT, MARKS = 0, 1
# Sentinels and the part (0 prefix, 1 middle, 2 suffix) that follows each.
ORDERS = {"psm": ((b"<P>", 0), (b"<S>", 2), (b"<M>", 1)), "spm": ((b"<S>", 2), (b"<P>", 0), (b"<M>", 1))}
Piece = tuple[int, int, int]


def cut(piece: Piece, *at: int) -> list[Piece]:
    """``piece`` split at the given offsets into it, in ascending order."""
    buffer, start, length = piece
    edges = [0, *at, length]
    return [(buffer, start + a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def arrange(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return [p for mark, part in ORDERS[form] for p in ((MARKS, SENTINELS.index(mark), len(mark)), parts[part])]


def split_output(output: bytes, form: str) -> list[Piece]:
    """The pieces of prefix, middle and suffix in an arranged output, in the order of the text."""
    parts: list[Piece] = [(TEXT, 0, 0)] * 3
    starts, at = [], 0
    for mark, _ in ORDERS[form]:
        starts.append(output.index(mark, at))
        at = starts[-1] + len(mark)
    for (mark, part), start, end in zip(ORDERS[form], starts, [*starts[1:], len(output)], strict=True):
        parts[part] = (TEXT, start + len(mark), end - start - len(mark))
    return parts


def read(pieces: Sequence[Piece], *buffers: bytes) -> Iterator[memoryview]:
    """The bytes of each piece in turn, without a copy."""
    views = [memoryview(b) for b in buffers]
    return (views[buffer][start : start + length] for buffer, start, length in pieces)


def digest(pieces: Sequence[Piece], *buffers: bytes) -> str:
    """SHA-256 of the pieces' bytes in order."""
    own = hashlib.sha256()
    for view in read(pieces, *buffers):
        own.update(view)
    return own.hexdigest()


def unit_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where units begin in UTF-8 ``data``: runs of A-Z and a-z, and every other character.
    ``starts`` has the first byte of each document."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    goes_on = letter.copy()
    goes_on[1:] &= letter[:-1]
    goes_on[starts[starts < len(data)]] = False
    return np.flatnonzero(~goes_on & ((data & 0xC0) != 0x80))


def _draws(doc_id: int, seed: str) -> list[int]:
    own = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(own[k : k + 8], 16) for k in range(0, 32, 8)]


def _as_text(values: list[bytes | None]) -> pa.Array:
    return pa.array(values, pa.binary()).view(pa.string())


NEW = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string", "output_sha256": "string"}


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: str = "1") -> DataFrame:
    """``docs`` with their texts rearranged for learning to fill in a middle part.

    Adds n (units of the text), form (plain, psm or spm), prefix_chars and middle_chars (NULL if
    plain), output and output_sha256. ``percent`` of the documents are rearranged, and of these
    ``suffix_first`` percent begin with the suffix. The choice and the two cuts depend on ``seed`` and
    doc_id alone. Texts that are empty or contain a sentinel stay plain, as do rows without
    doc_id; a NULL text is empty. Columns of ``docs`` with these names are replaced.
    """
    rest = [c for c in docs.columns if c not in NEW]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_id").to_pylist()
            for row, end, data, starts in text_pieces(batch.column("_text")):
                out: dict[str, list] = {k: [] for k in NEW}
                units, sizes = unit_starts(data, starts), np.diff(np.append(starts, len(data)))
                first = np.searchsorted(units, np.append(starts, len(data)))
                for i, doc_id in enumerate(ids[row:end]):
                    start, size, n = int(starts[i]), int(sizes[i]), int(first[i + 1] - first[i])
                    text = data[start : start + size].tobytes()
                    form, chars, pieces = "plain", (None, None), [(TEXT, 0, size)]
                    if size and doc_id is not None and not any(mark in text for mark, _ in ORDERS["psm"]):
                        a, b, rearranged, order = _draws(doc_id, seed)
                        if rearranged % 100 < percent:
                            form = "spm" if order % 100 < suffix_first else "psm"
                            places = np.append(units[first[i] : first[i + 1]] - start, size)
                            parts = cut(pieces[0], *sorted((int(places[a % (n + 1)]), int(places[b % (n + 1)]))))
                            chars = tuple(sum(map(len, (str(v, "utf-8") for v in read([p], text)))) for p in parts[:2])
                            pieces = arrange(parts, form)
                    row_of = (n, form, *chars, b"".join(read(pieces, text, SENTINELS)), digest(pieces, text, SENTINELS))
                    for values, value in zip(out.values(), row_of, strict=True):
                        values.append(value)
                own = batch.slice(row, end - row)
                columns = [_as_text(v) if k == "output" else pa.array(v, pa.int64() if NEW[k] == "long" else pa.string()) for k, v in out.items()]
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in rest), *columns], names=[*rest, *NEW])

    schema = docs.select(*rest, *[F.lit(None).cast(t).alias(c) for c, t in NEW.items()]).schema
    return docs.select(*rest, F.col("doc_id").alias("_id"), F.col("text").alias("_text")).mapInArrow(run, schema)


def restore_texts(rows: DataFrame) -> DataFrame:
    """``rows`` (output, form, others) with ``restored``, the text from which each output was made."""
    rest = [c for c in rows.columns if c != "restored"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = batch.column("output").cast(pa.binary()), batch.column("form").to_pylist()
            texts = []
            for output, form in zip(outputs, forms, strict=True):
                whole = output.as_py()
                texts.append(b"".join(read(split_output(whole, form), whole)) if form in ORDERS else whole)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), _as_text(texts)], names=[*rest, "restored"])

    return rows.select(*rest).mapInArrow(run, rows.select(*rest, F.lit(None).cast("string").alias("restored")).schema)
