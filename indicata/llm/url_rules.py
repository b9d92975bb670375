"""Verdicts on URLs from many pattern rules, of which each URL meets only a few.

A rule is filed under the rarest of the words that every URL it fits must contain. The words
of a URL fetch the rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.words import ascii_lower, split_words

NO_WORD = r"^a-z0-9"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path; a fitting rule of higher ``weight`` wins.
    ``words`` are lower-case runs of letters and digits that any fitting URL contains."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    weight: int


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains, from a path on: ``example.net/en/``."""
    return UrlRule(
        site, verdict, rf"^(?:[^/]*\.)?{re.escape(site)}", tuple(w for w in re.split("[^a-z0-9]+", site.lower()) if w), 1000 + len(site)
    )


def path_rule(word: str, verdict: str) -> UrlRule:
    """A rule for every site's paths with a segment ``word``."""
    return UrlRule(f"*/{word}", verdict, rf"(?i)/{re.escape(word)}(?:[/.]|$)", tuple(re.split("[^a-z0-9]+", word.lower())), 0)


# Pages without running text on most sites.
FORM_PAGES = tuple(path_rule(word, "block") for word in ("login", "signin", "signup", "register", "cart", "checkout", "password-reset", "wp-admin"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict for its column url.

    The host follows the first ``://`` (A-Z in lower case), the path follows the host up to a
    ``?`` or ``#``; both are empty for NULL or a text without ``://``. ``rule`` is the name of
    the fitting rule with the highest weight (then the smallest name), or NULL; then the
    verdict is ``default``. Columns of these names in ``pages`` are replaced. Each distinct URL
    is judged once, so repeated URLs cost nothing more.
    """
    spark = pages.sparkSession
    host = F.coalesce(ascii_lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1), F.lit(""))
    urls = pages.where("url IS NOT NULL").select("url").distinct()
    words = urls.select("url", F.explode(F.array_distinct(split_words(ascii_lower(F.col("url")), NO_WORD))).alias("word"))

    table = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, list(r.words), r.weight) for r in rules],
        "rule string, verdict string, pattern string, words array<string>, weight int",
    )
    literals = table.withColumn("word", F.explode("words"))
    frequency = words.join(literals.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("urls"))
    filed = (
        literals.join(frequency, "word", "left")
        .groupBy("rule", "verdict", "pattern", "weight")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "word"))["word"].alias("word"))
    )
    fitting = words.join(filed, "word").where(F.expr("concat({h}, {p}) RLIKE pattern".format(
        h="translate(regexp_extract(url, '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
        p="regexp_extract(url, '://[^/?#]*([^?#]*)', 1)",
    )))
    best = fitting.groupBy("url").agg(F.min(F.struct((-F.col("weight")).alias("order"), "rule", "verdict")).alias("best"))
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.select(*rest).join(best, "url", "left").select(
        *rest, host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
