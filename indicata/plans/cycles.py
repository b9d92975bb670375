"""Municipal results from one cycle to the next: suspect changes, and features for forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.functions.numeric import hundredths, mean_2dp, present
from indicata.plans.gold import municipal_network, state_of
from indicata.plans.silver import passing_rows

GRADE = 2


def assessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing results of the municipal network's second grade."""
    return municipal_network(passing_rows(spark, data_dir, L.INDICADOR_MUNICIPIO)).where(F.col("serie") == GRADE)


def suspect_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality's change since the year before, marked as suspect where it lies more than
    one and a half quartile ranges outside the quartiles of its state and year.

    Rates are compared as whole hundredths, so quartiles (quarters of them) and limits are exact. A
    state has at most 20,001 different changes, which bounds what its quartiles hold in memory.
    """
    rates = assessed(spark, data_dir).groupBy("id_municipio", "ano").agg(hundredths(mean_2dp("taxa_alfabetizacao")).alias("taxa"))
    earlier = rates.select("id_municipio", (F.col("ano") + 1).alias("ano"), F.col("taxa").alias("antes"))
    changes = rates.join(earlier, ["id_municipio", "ano"]).withColumns({"sigla_uf": state_of(), "variacao": F.col("taxa") - F.col("antes")}).where("sigla_uf IS NOT NULL")
    quartiles = changes.groupBy("sigla_uf", "ano").agg(F.percentile("variacao", [0.25, 0.75]).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    limits = quartiles.select("sigla_uf", "ano", (low - (high - low) * 1.5).alias("low"), (high + (high - low) * 1.5).alias("high"))
    return changes.join(limits, ["sigla_uf", "ano"]).select(
        "sigla_uf",
        "id_municipio",
        "ano",
        (F.col("antes") / 100).alias("taxa_anterior"),
        (F.col("taxa") / 100).alias("taxa"),
        (F.col("variacao") / 100).alias("variacao"),
        (F.round("low") / 100).alias("limite_inferior"),
        (F.round("high") / 100).alias("limite_superior"),
        ((F.col("variacao") < F.col("low")) | (F.col("variacao") > F.col("high"))).alias("suspeito"),
    )


def next_cycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per municipality and year for learning to predict the next year's rate (``alvo``).

    Features come from that year and earlier ones only: the rate, the one before it, the state's mean,
    the shares per level, and the 2030 target as last set by then.
    """
    means = {c: F.avg(present(c)) for c in L.LEVELS}
    own = assessed(spark, data_dir).groupBy("id_municipio", "ano").agg(F.avg("taxa_alfabetizacao").alias("taxa"), *[m.alias(c) for c, m in means.items()])
    by_year = Window.partitionBy("id_municipio").orderBy("ano")
    own = own.withColumns({
        "sigla_uf": state_of(),
        "ano_anterior": F.lag("ano").over(by_year),
        "taxa_anterior": F.lag("taxa").over(by_year),
        "alvo": F.when(F.lead("ano").over(by_year) == F.col("ano") + 1, F.lead("taxa").over(by_year)),
    })
    states = own.where("sigla_uf IS NOT NULL").groupBy("sigla_uf", "ano").agg(F.avg("taxa").alias("taxa_uf"))
    targets = passing_rows(spark, data_dir, L.META_MUNICIPIO).groupBy("id_municipio", "ano").agg(F.max(present("meta_alfabetizacao_2030")).alias("meta"))
    # At most one entry per valid year.
    paths = targets.groupBy("id_municipio").agg(F.collect_list(F.struct("ano", "meta")).alias("metas"))
    known = F.array_max(F.filter("metas", lambda t: t["ano"] <= F.col("ano")))
    joined = own.join(states, ["sigla_uf", "ano"], "left").join(paths, "id_municipio", "left")
    return joined.select("id_municipio", "ano", "taxa", "ano_anterior", "taxa_anterior", "taxa_uf", *L.LEVELS, known["meta"].alias("meta_2030"), "alvo")
