"""Corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.llm import hamming, jaccard, language, licenses, line_runs, mixing, packing, piece_table, repeats, rule_ledger, url_rules
from indicata.sources.tables import read_table


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into pieces of 2048-token windows that keep the sources' mix."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), window=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of texts it is linked to by 85 % common four-word shingles."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)


def cut_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that start anywhere else in the corpus."""
    cut = repeats.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), length=400)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.learn_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = language.predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to read in which pass so that small sources count up to twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, max_repeats=2.0)
    return mixed.select("doc_id", "source", mixing.text_bytes(F.col("text")).cast("long").alias("n_bytes"), "pass", "block")


SITE_RULES = (
    url_rules.site_rule("net/", "block"),
    url_rules.site_rule("example.net/en/", "allow"),
    url_rules.site_rule("example.com/de/", "block"),
    url_rules.site_rule("org/fr/", "allow"),
)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by rules on sites and paths."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, SITE_RULES + url_rules.FORM_PAGES)
    site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict", F.col("rule").alias("fitting_rule"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measurements of every document and whether the current policy keeps it."""
    ledger = rule_ledger.rule_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rule_ledger.passes("base")).alias("base_failed"),
        rule_ledger.passes("v1").alias("kept"),
        "failed",
    )


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("found", lambda f: f["base"])
    labels = lambda own: F.array_join(F.array_sort(F.array_distinct(F.transform(own, lambda f: f["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda f: f["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda f: f["start"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["score"])), F.lit(0.0)).alias("score"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return hamming.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def cut_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that three or more documents hold, but for the last one."""
    cut = line_runs.without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def rearrange_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document arranged for filling in its middle, and restored from that."""
    made = piece_table.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    restored = piece_table.restore_texts(made)
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("restored", 256).alias("restored_sha256"))
