"""Small stored profiles of municipal results, one per year, that answer for any span of years.

A profile holds what merges exactly (rows, sum, smallest and largest rate, and how often each
rate occurs, at most 10,001 values) and a sketch of the municipalities. A new or corrected year
replaces its own profile; no other year's results are read, and questions read no results at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.functions.numeric import hundredths
from indicata.plans.gold import municipal_network
from indicata.plans.silver import passing_rows
from indicata.session import fresh_dir
from indicata.sources.lake import partition_overwrite

PROFILE_SCHEMA = "linhas long, soma long, taxas array<struct<taxa: long, n: long>>, municipios binary, ano int"
# 2**14 registers keep the sketch within 2.5 % of the true count, three standard errors.
SKETCH_BITS = 14


def year_profiles(results: DataFrame) -> DataFrame:
    """One profile per year of ``results`` (ano, id_municipio, taxa_alfabetizacao with two decimals)."""
    rate = hundredths("taxa_alfabetizacao")
    counts = results.groupBy("ano", rate.alias("taxa")).agg(F.count(F.lit(1)).alias("n"))
    exact = counts.groupBy("ano").agg(
        F.sum("n").alias("linhas"), F.sum(F.col("taxa") * F.col("n")).alias("soma"), F.collect_list(F.struct("taxa", "n")).alias("taxas")
    )
    units = results.groupBy("ano").agg(F.hll_sketch_agg("id_municipio", F.lit(SKETCH_BITS)).alias("municipios"))
    return exact.join(units, "ano").select("linhas", "soma", "taxas", "municipios", "ano")


def update_profiles(results: DataFrame, path: str) -> int:
    """Add or replace the stored profiles of the years in ``results``; returns their number."""
    return partition_overwrite(year_profiles(results), path, ("ano",))


def span_answers(profiles: DataFrame) -> DataFrame:
    """For every pair of profiled years the figures of all rows from one to the other: rows, distinct
    municipalities (within 5 %), smallest, largest and mean rate, and quartiles."""
    years = profiles.agg(F.collect_set("ano").alias("anos"))
    spans = years.select("anos", F.explode("anos").alias("ano_de")).select("anos", "ano_de", F.explode("anos").alias("ano_ate"))
    spans = spans.where("ano_de <= ano_ate").select("ano_de", "ano_ate", F.explode(F.sequence("ano_de", "ano_ate")).alias("ano"))
    own = spans.join(profiles, "ano")
    span = ["ano_de", "ano_ate"]
    s, n = F.sum("soma"), F.sum("linhas")
    whole = own.groupBy(*span).agg(
        n.alias("linhas"),
        F.hll_sketch_estimate(F.hll_union_agg("municipios")).alias("municipios"),
        (F.call_function("div", s * 2 + n, n * 2) / 100).alias("taxa_media"),
    )
    rates = own.select(*span, F.inline("taxas")).groupBy(*span, "taxa").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*span).orderBy("taxa"))
    total = F.sum("n").over(Window.partitionBy(*span))
    places = rates.select(*span, "taxa", upto.alias("upto"), total.alias("total"))
    at = lambda q: (F.min(F.when(F.col("upto") * 4 >= F.col("total") * q, F.col("taxa"))) / 100).alias(f"p{25 * q}")
    quartiles = places.groupBy(*span).agg((F.min("taxa") / 100).alias("taxa_min"), (F.max("taxa") / 100).alias("taxa_max"), at(1), at(2), at(3))
    return whole.join(quartiles, span).select(*span, "linhas", "municipios", "taxa_min", "taxa_max", "taxa_media", "p25", "p50", "p75")


def year_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a profile per year of the municipal network's results and answer every span from them."""
    path = f"{fresh_dir(spark, 'year-profiles')}/profiles"
    update_profiles(municipal_network(passing_rows(spark, data_dir, L.INDICADOR_MUNICIPIO)), path)
    return span_answers(spark.read.schema(PROFILE_SCHEMA).parquet(path))
