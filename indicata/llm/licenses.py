"""Licence notices in texts, found by the positions of the rarest words of known wordings.

Each wording is filed under the rarest words of its key phrase, with their places in it. The words
of a text that are filed fetch postings: where each wording would start. Starts on which all
filed words of a wording agree are candidates; there the whole key phrase must stand, and most
of the wording's other words must stand near their places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.llm.notices import BASE, NO_WORD, NOTICES, OPENINGS, Wording, words_of
from indicata.llm.words import ascii_lower, let, split_words

FOUND = "array<struct<start: bigint, label: string, score: double, base: boolean>>"


def _first_place(own: list[str], phrase: list[str]) -> int:
    return next(i for i in range(len(own)) if own[i : i + len(phrase)] == phrase)


def _literals(words: list[str]) -> Column:
    return F.array(*(F.lit(w) for w in words))


def document_frequency(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many texts each word of ``vocabulary`` stands; words in none are left out. At most one
    row per word comes back."""
    own = F.array_intersect(split_words(ascii_lower(F.col("text")), NO_WORD), _literals(vocabulary))
    counts = docs.select(F.explode(own).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return {r["word"]: r["n"] for r in counts.collect()}


def scan_licenses(
    docs: DataFrame, base: tuple[Wording, ...] = BASE, notices: tuple[Wording, ...] = OPENINGS + NOTICES, filed_words: int = 3, shift: int = 3
) -> DataFrame:
    """``docs`` with n_words and ``found``, by place: start (word number from 0, counted back from the key
    phrase), label, score (share of the wording's words in place) and base, for every place of a
    wording in its column text.

    A word is in place up to ``shift`` words away from where the wording has it, so notices with
    added, lost or changed words are found. A wording is filed under ``filed_words`` words; as all are
    of its key phrase, none of its places is missed, however many there are.

    A NULL or empty text has no words. Columns named n_words or found in ``docs`` are replaced. The number
    of wordings is bounded by the caller's lists, so their index is part of the expression.
    """
    rest = [c for c in docs.columns if c not in ("n_words", "found")]
    keys = [words_of(w.key) for w in base + notices]
    texts_with = document_frequency(docs, sorted({w for key in keys for w in key}))
    filed = [sorted(set(key), key=lambda w: (texts_with.get(w, 0), w))[:filed_words] for key in keys]
    index = sorted({w for own in filed for w in own})
    rarest = sorted({own[0] for own in filed})

    def places(words: Column, postings: Column, number: int) -> Column:
        """Where wording ``number`` stands in the text."""
        wording = (base + notices)[number]
        own, key = words_of(wording.text), keys[number]
        at = _first_place(own, key)

        def starts(word: str) -> Column:
            return F.transform(F.filter(postings, lambda p: p["word"] == word), lambda p: p["place"] - (at + key.index(word)))

        def in_place(start: Column) -> Column:
            if own == key:
                return F.lit(1.0)
            near = lambda i: F.greatest(start + i - shift, F.lit(0))
            around = lambda i: F.slice(words, near(i) + 1, F.greatest(start + i + shift + 1 - near(i), F.lit(0)))
            return F.size(F.filter(_literals(own), lambda w, i: F.array_contains(around(i), w))) / F.lit(len(own))

        # A repeated word of the key phrase is filed at its first place there, which every notice has.
        agreed = reduce(F.array_intersect, [starts(w) for w in filed[number]])
        with_key = F.filter(agreed, lambda s: F.slice(words, F.greatest(s + at, F.lit(0)) + 1, len(key)) == _literals(key))
        found = F.transform(
            with_key,
            lambda s: F.struct(
                F.greatest(s, F.lit(0)).cast("long").alias("start"), F.lit(wording.label).alias("label"), in_place(s).alias("score"), F.lit(number < len(base)).alias("base")
            ),
        )
        return F.filter(found, lambda f: f["score"] >= 0.8)

    def search(words: Column) -> Column:
        postings = F.filter(F.transform(words, lambda w, i: F.when(w.isin(index), F.struct(w.alias("word"), i.alias("place")))), lambda p: p.isNotNull())
        none = F.array().cast(FOUND)
        of = lambda p, number: F.when(F.exists(p, lambda q: q["word"] == filed[number][0]), places(words, p, number)).otherwise(none)
        return let(postings, lambda p: F.array_sort(F.concat(*(of(p, number) for number in range(len(keys))))))

    none = F.array().cast(FOUND)
    words = split_words(ascii_lower(F.col("text")), NO_WORD)
    scanned = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.when(F.arrays_overlap(w, _literals(rarest)), search(w)).otherwise(none).alias("found")))
    return docs.select(*rest, scanned.alias("_scan")).select(*rest, "_scan.n_words", "_scan.found")
