"""Removal of lines that recur in many documents, through levelled sorted runs of line hashes.

Documents arrive in batches. Every batch adds one run: for each line key the number of documents
that hold it and the largest doc_id among them, sorted by hash. A level of ``fanout`` runs is
merged into one run of the next level, so a new batch meets few runs however many came before it.
Lines are compared by 128-bit hashes; texts only move where lines leave them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.llm.storage import result_of, stored, working_tables
from indicata.llm.words import ascii_lower, let

BLANKS = " \t\n\x0b\x0c\r"
KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without outer blanks and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    # ``lower`` is much faster and changes nothing else in pure ASCII.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(ascii_lower(bare))


def _hashed(line: Column, place: Column, min_chars: int) -> Column:
    hashes = let(line_key(line), lambda k: F.when(F.char_length(k) >= min_chars, F.struct(F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2"))))
    return let(hashes, lambda h: F.when(h.isNotNull(), F.struct(h["h1"].alias("h1"), h["h2"].alias("h2"), place.alias("place"))))


def hashed_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """One row per line whose key has ``min_chars`` characters: doc_id, print (a hash of the
    text), place (from 0), h1, h2, and first, which is true at a key's first line in its document.
    Documents without doc_id or text have none."""
    lines = F.array_compact(F.transform(F.split("text", "\n"), lambda line, i: _hashed(line, i, min_chars)))
    # Sorted by hash, equal keys of a document lie side by side.
    first = lambda own: F.transform(
        own, lambda x, i: F.struct(x["h1"].alias("h1"), x["h2"].alias("h2"), x["place"].alias("place"), ((i == 0) | (F.get(own, i - 1)["h1"] != x["h1"]) | (F.get(own, i - 1)["h2"] != x["h2"])).alias("first"))
    )
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("print"), F.inline(let(F.sort_array(lines), first))
    )


class LineRuns:
    """The runs of all batches so far, level by level."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def _sorted_run(self, keys: DataFrame, level: int) -> None:
        """Store ``keys`` as a run of ``level``; a full level becomes one run of the next."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(keys.sortWithinPartitions(*KEY), "line-run"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._sorted_run(_merged(full), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Add the hashed lines of new documents. A line that many of them hold is counted
        inside each task before it moves."""
        self._sorted_run(lines.groupBy(*KEY).agg(F.count_if("first").alias("docs"), F.max("doc_id").alias("last")), 0)

    def keys(self) -> DataFrame:
        """Every key once: h1, h2, docs, last."""
        return _merged([run for level in self.levels for run in level])

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The lines whose key no run holds: a merge anti-join with each run."""
        runs = [run for level in self.levels for run in level]
        return reduce(lambda rest, run: rest.join(run.hint("merge"), KEY, "left_anti"), runs, lines)


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 5) -> DataFrame:
    """``docs`` with ``kept``, the text without lines that recur, and n_lines and n_dropped.

    Lines end at \\n. A line goes if its key (see :func:`line_key`) has ``min_chars`` characters
    and lies in ``min_documents`` documents, unless its document has the largest doc_id of these.
    A NULL text counts as empty, which is one empty line. Rows that repeat a doc_id are documents
    of their own with equal rank; those without a doc_id neither count nor lose lines. Other columns
    stay; those named kept, n_lines or n_dropped are replaced.
    """
    with working_tables(docs.sparkSession):
        part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
        lines = stored(hashed_lines(docs.select("doc_id", "text"), min_chars).withColumn("batch", part), "lines", "batch")
        runs = LineRuns()
        for batch in range(batches):
            runs.add(lines.where(F.col("batch") == batch))
        repeated = runs.keys().where(F.col("docs") >= min_documents)
        hits = lines.join(repeated, KEY).where("doc_id < last")
        dropped = result_of(hits.groupBy("doc_id", "print").agg(F.collect_set("place").alias("places")), "dropped-lines")
    rest = [c for c in docs.columns if c not in ("kept", "n_lines", "n_dropped")]
    own = dropped.select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), "places").hint("shuffle_hash")
    joined = docs.select(*rest).join(own, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_print")), "left")
    text = F.coalesce("text", F.lit(""))
    left = lambda all_lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "places"), lambda i: F.get(all_lines, i)), "\n"
    )
    return joined.select(
        *rest,
        F.when(F.col("places").isNull(), text).otherwise(let(F.split(text, "\n"), left)).alias("kept"),
        (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_dropped"),
    )
