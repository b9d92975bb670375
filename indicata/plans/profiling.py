"""Profiling jobs over the raw entity tables of a data folder.

These answer the first questions asked of a new delivery (how big, which years, how
many gaps, which codes, how rates are distributed) as Spark aggregations that return
small tables instead of charts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.operators import profile
from indicata.plans.gold import municipal_network, state_of
from indicata.plans.silver import passing_rows
from indicata.sources.tables import read_entity
from indicata.streaming.decode import decode_messages
from indicata.streaming.ingest import file_log

RATE = "taxa_alfabetizacao"


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {spec.table: read_entity(spark, data_dir, spec) for spec in L.ENTITIES}


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column types of each raw entity table."""
    return profile.shape(_raw_tables(spark, data_dir))


def profile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years present in each raw entity table, invalid years included."""
    return profile.periods(_raw_tables(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw municipal results, worst first, with the
    table's total of missing cells."""
    return profile.nulls(read_entity(spark, data_dir, L.INDICADOR_MUNICIPIO))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the network, grade and year columns."""
    return profile.value_counts(read_entity(spark, data_dir, L.INDICADOR_MUNICIPIO), ["rede", "serie", "ano"])


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct municipalities and states in the raw result tables."""
    muni = profile.distinct_count(read_entity(spark, data_dir, L.INDICADOR_MUNICIPIO), "id_municipio")
    states = profile.distinct_count(read_entity(spark, data_dir, L.INDICADOR_UF), "sigla_uf")
    return muni.select(
        F.lit(L.INDICADOR_MUNICIPIO.table).alias("tabela"), F.lit("id_municipio").alias("coluna"), "distintos"
    ).unionByName(
        states.select(F.lit(L.INDICADOR_UF.table).alias("tabela"), F.lit("sigla_uf").alias("coluna"), "distintos")
    )


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of rate and score over the raw municipal results."""
    return profile.describe(read_entity(spark, data_dir, L.INDICADOR_MUNICIPIO), [RATE, "media_portugues"])


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of the raw municipal literacy rate."""
    return profile.histogram(read_entity(spark, data_dir, L.INDICADOR_MUNICIPIO), RATE, 40)


def profile_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the raw municipal literacy rate on 200 points."""
    return profile.density(read_entity(spark, data_dir, L.INDICADOR_MUNICIPIO), RATE, 200)


def profile_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of the raw municipal literacy rate per grade."""
    return profile.box_stats(read_entity(spark, data_dir, L.INDICADOR_MUNICIPIO), "serie", RATE)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of passing municipal-network rates per state and year, from
    mergeable sketches, for inputs too large for exact order statistics."""
    rows = municipal_network(passing_rows(spark, data_dir, L.INDICADOR_MUNICIPIO)).withColumn("sigla_uf", state_of())
    return profile.approx_quartiles(rows, ["sigla_uf", "ano"], RATE)


def approx_distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct municipalities in batch results and in stream events (within
    about 1% relative standard deviation)."""
    batch = profile.distinct_count(read_entity(spark, data_dir, L.INDICADOR_MUNICIPIO), "id_municipio", approximate=True)
    events = decode_messages(file_log(spark, data_dir))
    stream = profile.distinct_count(events, "id_municipio", approximate=True)
    return batch.select(F.lit("municipal_results").alias("fonte"), "distintos").unionByName(
        stream.select(F.lit("stream_messages").alias("fonte"), "distintos")
    )
