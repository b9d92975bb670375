"""From raw documents to training windows: filter, deduplicate, mix and pack a corpus.

Each stage takes the documents that the stage before it kept; its result is written to the
shared folder and read again, so a lost machine costs no more than the stage it was lost in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.llm import jaccard, language, mixing, packing, repeats
from indicata.llm.storage import stored
from indicata.session import small_batches
from indicata.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognisable language; a missing language label is filled in."""
    small_batches(spark)
    found = language.predict_languages(docs.select(COLUMNS), language.learn_languages(docs))
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id."""
    small_batches(spark)
    groups = jaccard.similar_documents(docs, words=5, percent=80)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.select(COLUMNS).join(others, "doc_id", "left_anti").distinct()


def unrepeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without their passages of more than 50 words, or of 250 bytes, that occur elsewhere;
    emptied documents go."""
    small_batches(spark)
    cut = repeats.without_repeats(docs.select(COLUMNS), length=250, words=51)
    # A cut can fall inside a character; its remaining bytes go too.
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = F.size("spans") > 0
    return (
        cut.withColumn("text", F.when(changed, rest).otherwise(F.col("text")))
        .where(~changed | (F.trim("text") != ""))
        .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(COLUMNS)
    )


def tempered_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document once or twice, so that small sources weigh more."""
    return mixing.mix_sources(docs.select(COLUMNS), max_repeats=2.0).select(COLUMNS)


def packed_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in windows of 2048 tokens."""
    small_batches(spark)
    return packing.pack_documents(docs, window=2048)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated strings", unrepeated_text),
    ("mixing", tempered_sources),
    ("packing", packed_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
