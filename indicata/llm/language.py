"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. Per bit a binary classifier over byte n-grams
predicts whether a text belongs to the languages with +1. A text gets the language whose
codeword fits the predicted bits best, where each bit counts by how well it separates the
languages; a text that fits two codewords almost alike is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.shingles import text_pieces

BUCKETS = 1 << 15
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (language x bit), n-gram weights (bucket x bit) and the weight of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def _ngrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that end at each place, with A-Z as a-z."""
    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32
    x = lower[data]
    code = x.copy()
    code[1:] |= x[:-1] << np.uint32(8)
    code[2:] |= x[:-2] << np.uint32(16)
    return (code * np.uint32(2654435761)) >> np.uint32(17)


def codewords(n: int) -> np.ndarray:
    """One codeword per language: all ways to divide up to seven languages in two, else random
    words of which the set with the largest least distance is taken."""
    if n <= 7:
        bits = [b for b in product((1, -1), repeat=max(n - 1, 0)) if -1 in b]
        return np.array([[1, *b] for b in bits] or [[1] * n], np.float64).T
    rng, best = np.random.default_rng(7), (-1, None)
    for _ in range(200):
        codes = rng.choice([-1.0, 1.0], (n, int(np.ceil(10 * np.log2(n)))))
        distance = codes.shape[1] - (codes @ codes.T)[np.triu_indices(n, 1)].max()
        if distance > best[0] and (np.abs(codes.sum(axis=0)) < n).all():
            best = (distance, codes)
    return best[1]


def learn_languages(examples: DataFrame) -> LanguageModel:
    """Fit the classifiers on all rows of ``examples`` (text, lang) that have both values.

    Tasks count n-grams per language, so only these counts (languages x 32,768 at most) leave
    them. Every language weighs the same, however many examples it has.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, own in counts.items():
                at = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(own[at])], names=["lang", "bucket", "n"])

        for batch in batches:
            langs = batch.column(1).to_pylist()
            for row, end, data, starts in text_pieces(batch.column(0)):
                grams, stops = _ngrams(data), np.append(starts[1:], len(data))
                for i in range(row, end):
                    own = np.bincount(grams[starts[i - row] : stops[i - row]], minlength=BUCKETS)
                    counts[langs[i]] = counts[langs[i]] + own if langs[i] in counts else own
            if len(counts) > 200:
                yield from flush()
                counts = {}
        yield from flush()

    found = (
        examples.where("text IS NOT NULL AND lang IS NOT NULL")
        .select("text", "lang")
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(found["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, found["lang"].to_numpy(str)) if languages else [], found["bucket"].to_numpy(int)] += found["n"].to_numpy(float)
    share = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((BUCKETS, codes.shape[1] if languages else 0)), np.ones(codes.shape[1] if languages else 0))
    sides = [np.stack([share[codes[:, b] == side].mean(axis=0) for b in range(codes.shape[1])], axis=1) for side in (1, -1)]
    weights = np.log(sides[0]) - np.log(sides[1])
    # The margin that each language's own n-grams give on average, and the least of them.
    expected = (share @ weights) * codes
    scale = np.maximum(expected.min(axis=0), 1e-3)
    return LanguageModel(languages, codes, weights / scale, scale / scale.sum())


def predict_languages(docs: DataFrame, model: LanguageModel, unclear: float = 0.6) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and ambiguous, from its column text alone.

    A text that is NULL or has no letter gets the language 'und' and the score 0, as does every
    text if the model knows no language. Ambiguous texts keep their best language; their score
    is below ``unclear``. Columns of these names in ``docs`` are replaced.
    """
    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    if not model.languages:
        return docs.select(*rest, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    known = docs.sparkSession.sparkContext.broadcast((model.languages, model.codes, model.weights.astype(np.float32), model.trust))

    def predict(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        languages, codes, weights, trust = known.value
        for texts, letters in columns:
            best, scores = [], []
            for _, _, data, starts in text_pieces(texts):
                sizes = np.diff(np.append(starts, len(data)))
                filled = np.flatnonzero(sizes)
                margins = np.zeros((len(starts), codes.shape[1]))
                if len(filled):
                    grams = _ngrams(data)
                    for bit in range(codes.shape[1]):
                        column = np.ascontiguousarray(weights[:, bit])
                        margins[filled, bit] = np.add.reduceat(column[grams], starts[filled], dtype=np.float64) / sizes[filled]
                loss = np.stack([np.logaddexp(0, -4 * margins * code) @ trust for code in codes], axis=1)
                odds = np.exp(4 * (loss.min(axis=1, keepdims=True) - loss))
                best.extend(loss.argmin(axis=1))
                scores.extend(1 / odds.sum(axis=1))
            found = [
                {"lang_pred": languages[b], "score": float(s), "ambiguous": bool(s < unclear)} if ok else {"lang_pred": UNKNOWN, "score": 0.0, "ambiguous": True}
                for b, s, ok in zip(best, scores, letters.to_pylist(), strict=True)
            ]
            yield pa.array(found, pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))

    # Texts go to Python once and never come back. Called nondeterministic, the function is not
    # repeated for a later filter on its result.
    score = F.arrow_udf(predict, "lang_pred string, score double, ambiguous boolean").asNondeterministic()
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*rest, score("text", has_letters).alias("_found")).select(*rest, "_found.*")
