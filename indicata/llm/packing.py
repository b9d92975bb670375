"""Packing of documents into fixed token windows that keep a target mixture of sources.

Every source has a queue of documents. A deficit round robin serves the queues: in each
turn a source earns credit in proportion to its target share and speaks as soon as the
credit covers the rest of its document or a minimum piece. What a source is owed is
carried from window to window, and from block to block: a block of documents starts with
the credit its sources have left after all earlier blocks.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 1
# The vocabulary's only special token; its id follows those of the ranks.
SPECIAL = "<|endoftext|>"
BLOCK_BYTES = 16 << 20
# Token ids that a task hands back at once.
PART_BYTES = 2 << 20
# Few and short words make up most of a corpus. So many take about 45 MB.
CACHED_WORDS = 200_000
CACHED_CHARS = 40
# White space that a cut at single blanks would split differently from the whole text.
_LONG_BLANKS = re.compile(r"\s{3}|\s{2}\Z")
OUTPUT = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class WordTokenizer:
    """Byte-level BPE that remembers the ids of common words, in bounded memory.

    Token boundaries of this vocabulary always fall before a single blank, so a text can be
    cut there and its words looked up. Texts with longer white space or the special token, which
    keeps its own id, are encoded whole.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self._encode = self._encoding.encode_ordinary
        self._words: dict[str, bytes] = {}

    def _packed(self, text: str) -> bytes:
        ids = self._encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def packed_ids(self, text: str) -> bytes:
        """The ids of ``text`` as consecutive little-endian unsigned 32-bit integers."""
        if SPECIAL in text:
            ids = self._encoding.encode(text, allowed_special="all")
            return struct.pack(f"<{len(ids)}I", *ids)
        if _LONG_BLANKS.search(text):
            return self._packed(text)
        first, *words = text.split(" ")
        known = self._words
        ids = list(map(known.get, words))
        if None in ids:
            for i, found in enumerate(ids):
                if found is None:
                    word = words[i]
                    ids[i] = known.get(word) or self._packed(" " + word)
                    if len(word) <= CACHED_CHARS:
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        known[word] = ids[i]
        return self._packed(first) + b"".join(ids)


def fill_windows(
    queues: dict, shares: dict, credit: dict, window: int, min_piece: int
) -> Iterator[tuple[object, int, int, int, int]]:
    """Deficit round robin over ``queues`` (source -> deque of [document, tokens]).

    Yields (document, start, length, window number, offset) until all queues are empty.
    The rest that doesn't fill a window is laid out in windows whose lengths are powers of
    two, so that no window needs padding.
    """
    left = sum(tokens for queue in queues.values() for _, tokens in queue)
    size = window if left >= window else 1 << max(left.bit_length() - 1, 0)
    number = offset = 0
    taken = dict.fromkeys(queues, 0)
    while left:
        active = [s for s, queue in queues.items() if queue]
        need = {s: min(queues[s][0][1] - taken[s], min_piece) for s in active}
        turns = min((need[s] - credit[s]) / shares[s] for s in active)
        if turns > 0:
            for s in active:
                credit[s] += turns * shares[s]
        for s in active:
            if credit[s] < need[s] - 1e-6:
                continue
            document, tokens = queues[s][0]
            piece = min(tokens - taken[s], max(need[s], int(credit[s])))
            credit[s] -= piece
            while piece:
                part = min(piece, size - offset)
                yield document, taken[s], part, number, offset
                taken[s] += part
                offset += part
                piece -= part
                left -= part
                if offset == size:
                    number, offset = number + 1, 0
                    size = window if left >= window else 1 << max(left.bit_length() - 1, 0)
            if taken[s] == tokens:
                queues[s].popleft()
                taken[s] = 0


def _pack_block(block: int, rows: list, shares: dict, credit: dict, window: int, min_piece: int) -> Iterator[pa.RecordBatch]:
    """The pieces of one block's documents (source, doc_id, token ids), in parts of about PART_BYTES."""
    queues: dict = {}
    for row in rows:
        queues.setdefault(row[0], deque()).append([row, len(row[2]) // 4])
    out: dict[str, list] = {k: [] for k in OUTPUT.names}
    size = 0
    least = 1e-6
    for row, start, length, number, offset in fill_windows(
        queues,
        {s: max(shares.get(s, 0.0), least) for s in queues},
        {s: credit.get(s, 0.0) for s in queues},
        window,
        min_piece,
    ):
        out["doc_id"].append(row[1])
        out["start"].append(start)
        out["length"].append(length)
        out["token_ids"].append(row[2][4 * start : 4 * (start + length)])
        out["doc_tokens"].append(len(row[2]) // 4)
        out["sequence_id"].append(block << 32 | number)
        out["offset"].append(offset)
        size += 4 * length
        if size >= PART_BYTES:
            yield pa.RecordBatch.from_pydict(out, schema=OUTPUT)
            out, size = {k: [] for k in OUTPUT.names}, 0
    if size:
        yield pa.RecordBatch.from_pydict(out, schema=OUTPUT)


def pack_documents(
    docs: DataFrame,
    ranks_file: str | None = None,
    window: int = 2048,
    min_piece: int = 256,
    targets: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
    measure: Column | None = None,
) -> DataFrame:
    """Pack all documents into windows of ``window`` tokens with a target mix of sources.

    ``docs`` needs doc_id, text and source; other columns are ignored. ``targets`` (source,
    share) fixes the mix; by default every source keeps its share of the text's bytes.
    ``ranks_file`` is a rank file of the byte-level vocabulary (default: byte_bpe_50k.tiktoken
    in the folder TOKENIZER_DIR). Each document is followed by one end-of-document id.

    Returns one row per piece: doc_id, start, length, token_ids (little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id, offset. A NULL or empty text is one end-of-document id.
    A NULL source is a source of its own. Rows that share a doc_id, or have none, are packed
    separately. An empty table gives no rows.

    Documents are dealt by a hash into blocks of about ``block_bytes``, so a source or a
    repeated document that holds much of the corpus is spread evenly; a task holds one block.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.col("source").cast("string").alias("source"),
    )
    total = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    rows = rows.withColumn("order", F.xxhash64("doc_id", "source", "text")).withColumn("block", F.pmod(F.col("order"), F.lit(blocks)))

    sizes = rows.groupBy("source", "block").agg(F.sum(F.octet_length("text") + 1).cast("double").alias("bytes"))
    by_block = sizes.groupBy("block").agg(F.sum("bytes").alias("block_total"))
    if targets is None:
        shares = sizes.groupBy("source").agg((F.sum("bytes") / F.lit(float(total or 1))).alias("share"))
    else:
        shares = targets.select(F.col("source").cast("string").alias("source"), F.col("share").cast("double").alias("share"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    owed = (
        shares.withColumnRenamed("source", "of")
        .join(sizes, F.col("of").eqNullSafe(F.col("source")), "right")
        .join(by_block, "block")
        .withColumn("credit", F.coalesce(F.sum(F.col("share") * F.col("block_total") - F.col("bytes")).over(earlier), F.lit(0.0)))
    )
    dealt = (
        owed.select("block", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("order"), F.lit(None).cast("long").alias("doc_id"), "source", F.lit("").alias("text"), "share", "credit")
        .unionByName(rows.select("block", F.lit(1).alias("kind"), "order", "doc_id", "source", "text", F.lit(None).cast("double").alias("share"), F.lit(None).cast("double").alias("credit")))
        .repartition("block")
        .sortWithinPartitions("block", "kind", "order", "doc_id", "source")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(ranks_file)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        current, waiting, shares_here, credit = None, [], {}, {}

        def finished() -> Iterator[pa.RecordBatch]:
            tokens = sum(len(ids) for _, _, ids in waiting) / 4
            per_byte = tokens / max(1, sum(sizes_here))
            return _pack_block(current, waiting, shares_here, {s: c * per_byte for s, c in credit.items()}, window, min_piece)

        sizes_here: list[int] = []
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            others = (batch.column(c).to_pylist() for c in ("block", "kind", "doc_id", "source", "share", "credit"))
            for text, block, kind, doc_id, source, share, owed_bytes in zip(texts, *others, strict=True):
                if block != current:
                    if waiting:
                        yield from finished()
                    current, waiting, shares_here, credit, sizes_here = block, [], {}, {}, []
                if kind == 0:
                    shares_here[source], credit[source] = share or 0.0, owed_bytes
                else:
                    waiting.append((source, doc_id, tokenizer.packed_ids(text) + end))
                    sizes_here.append(len(text) + 1)
        if waiting:
            yield from finished()

    return dealt.select("block", "kind", "doc_id", "source", "text", "share", "credit").mapInArrow(
        pack, "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    )
