"""Quality rules kept as a ledger: measured once, judged as often as policies change.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per
failed rule. A policy is a set of rules under a version; applying it, and asking what each of
its rules adds, takes bit operations on the ledger only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.llm.words import let, split_words

BLANKS = r"\x20\x09-\x0D"
WINDOW = 8


@dataclass(frozen=True)
class QualityRule:
    """A document fails if ``fails``, a SQL condition over the measurements, is true."""

    name: str
    fails: str


RULES = (
    QualityRule("few_words", "n_words < 20"),
    QualityRule("repeated_text", "100 * n_repeat_words > 30 * n_words"),
    QualityRule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    QualityRule("symbols", "10 * n_symbols > n_words"),
    QualityRule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
)
BASE = ("few_words", "repeated_text")
# Versions stay as they are once used; a change of mind is a new version.
POLICIES = {"base": BASE, "v1": tuple(r.name for r in RULES)}


def mask(names: tuple[str, ...]) -> int:
    """The ledger's bits of the rules ``names``."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule.name in names)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the same text."""
    prints = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        prints,
        lambda p: F.when(
            F.size(p) >= WINDOW, F.transform(F.sequence(F.lit(1), F.size(p) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(p, i, F.lit(WINDOW))))
        ).otherwise(F.array().cast("array<bigint>")),
    )

    def covered(w: Column) -> Column:
        ordered = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        same = lambda s, x, k: F.coalesce(F.get(s, k)["x"] == x["x"], F.lit(False))
        places = let(ordered, lambda s: F.array_sort(F.transform(F.filter(s, lambda x, k: same(s, x, k - 1) | same(s, x, k + 1)), lambda x: x["i"])))
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            places, start, lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"]
        )

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))).cast("long")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements of its column text and ``failed``, the failed rules' bits.

    Adds n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines (those equal
    to an earlier one), n_repeat_words and failed, in place of columns of these names. A NULL
    or blank text has no words and fails the rule on few words.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "failed")
    rest = [c for c in docs.columns if c not in added]
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = let(
        split_words(F.col("text"), BLANKS),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    lines = let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]")),
        lambda own: F.struct(F.size(own).cast("long").alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines")),
    )
    symbols = (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long")
    ledger = docs.select(*rest, measured.alias("_words"), lines.alias("_lines"), symbols.alias("n_symbols")).select(
        *rest, "_words.n_words", "_words.word_chars", "n_symbols", "_lines.n_lines", "_lines.n_dup_lines", "_words.n_repeat_words"
    )
    bits = sum((F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES)), F.lit(0))
    return ledger.withColumn("failed", bits.cast("long"))


def passes(version: str) -> Column:
    """Whether a ledger's document passes all rules of a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy does: rule, rejected documents, and those it rejects alone,
    which would pass without it. Documents with the same bits are counted before anything else."""
    own = mask(POLICIES[version])
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(own)).alias("failed")).agg(F.count("*").alias("n"))
    names = [(k, rule.name) for k, rule in enumerate(RULES) if own >> k & 1]
    rules = F.array(*(F.struct(F.lit(1 << k).cast("long").alias("bit"), F.lit(name).alias("rule")) for k, name in names))
    return (
        counts.select("failed", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone"),
        )
    )
