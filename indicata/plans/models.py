"""Models over municipal results: next-cycle rate regression, 2030-target risk
classification and vulnerability clustering.

All three start from one feature row per (municipality, grade, year) of the passing
municipal-network results: rate, score, the nine level shares and the gap to the unit's
2025 target. A model sees a missing value as the column's mean, beside a flag, so it pulls
neither way. Both forecasts predict the next year's result, and a fifth of the municipalities
takes no part in training, so that their error can be measured. Repeated keys are reduced to one row first, so a re-delivered result does
not count twice. The feature rows are checkpointed to the shared checkpoint folder
before fitting: the optimisers pass over them many times, and a written table both
spares recomputing features per pass and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.functions.codes import target_gap
from indicata.functions.numeric import mean_2dp, present
from indicata.operators import learn
from indicata.operators.aggregates import greatest_per_key
from indicata.plans.gold import municipal_network
from indicata.plans.silver import passing_rows
from indicata.session import shared_dir
from indicata.streaming.ingest import file_log, risk_events

GAPPY = ["media_portugues", *L.LEVELS, "gap_meta_2025"]
BASE_FEATURES = ["taxa_alfabetizacao", *GAPPY, "sem_media", "niveis_ausentes", "sem_meta"]
SEED = 11


def unit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per (id_municipio, serie, ano) of municipal-network results."""
    spec = L.INDICADOR_MUNICIPIO
    rows = municipal_network(passing_rows(spark, data_dir, spec)).select(*spec.columns)
    rows = greatest_per_key(rows, ["id_municipio", "serie", "ano"])
    targets = passing_rows(spark, data_dir, L.META_MUNICIPIO).select(
        "id_municipio", "ano", F.col("meta_alfabetizacao_2025").alias("meta_2025"), F.col("meta_alfabetizacao_2030").alias("meta_2030")
    )
    targets = greatest_per_key(targets, ["id_municipio", "ano"], ["meta_2025", "meta_2030"])
    joined = rows.join(targets, ["id_municipio", "ano"], "left")
    flag = lambda c: F.col(c).isNull().cast("double")
    return joined.select(
        "id_municipio",
        "serie",
        "ano",
        "taxa_alfabetizacao",
        *[present(c).alias(c) for c in ("media_portugues", *L.LEVELS)],
        target_gap("taxa_alfabetizacao", "meta_2025").alias("gap_meta_2025"),
        "meta_2030",
    ).withColumns({"sem_media": flag("media_portugues"), "niveis_ausentes": flag(L.LEVELS[0]), "sem_meta": flag("gap_meta_2025")})


def _filled(rows: DataFrame, known: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with missing values of ``columns`` set to the mean over ``known``."""
    means = known.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return rows.fillna({c: means[c] if means[c] is not None else 0.0 for c in columns})


def _held_out_units(features: DataFrame) -> DataFrame:
    """About a fifth of municipalities, chosen at random with a fixed seed, held out
    for evaluation; every year of a held-out municipality is held out together."""
    units = features.select("id_municipio").distinct()
    _, test = units.randomSplit([0.8, 0.2], seed=SEED)
    return test.withColumn("_teste", F.lit(True))


def _checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder (resolved first, so the
    folder exists before Spark needs it), with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _with_next_result(feats: DataFrame) -> DataFrame:
    """Feature rows with the unit's rate a year later (taxa_seguinte) and their role
    (conjunto): treino, teste (held out) or previsao (no later result yet)."""
    following = feats.select(
        "id_municipio", "serie", (F.col("ano") - 1).alias("ano"), F.col("taxa_alfabetizacao").alias("taxa_seguinte")
    )
    rows = feats.join(following, ["id_municipio", "serie", "ano"], "left").join(_held_out_units(feats), ["id_municipio"], "left")
    role = F.when(F.col("taxa_seguinte").isNull(), "previsao").when(F.col("_teste"), "teste").otherwise("treino")
    return rows.withColumn("conjunto", role).drop("_teste")


def rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each municipality's rate in the next assessment cycle from its current
    rate, score, level shares and target gap, with a least-squares model trained on
    consecutive-year pairs of the other municipalities. Returns every feature row with
    its prediction, the observed next rate where known, and its role (training, held
    out, or a forecast for a year with no next result yet)."""
    rows = _checkpointed(_with_next_result(unit_features(spark, data_dir)))
    train = rows.where(F.col("conjunto") == "treino")
    out_cols = ["id_municipio", "serie", "ano", "taxa_alfabetizacao", "taxa_seguinte", "conjunto"]
    if train.isEmpty():
        return rows.select(*out_cols, F.lit(None).cast("double").alias("taxa_prevista"))
    model = learn.fit_linear(_filled(train, train, GAPPY), BASE_FEATURES, "taxa_seguinte", reg=0.1)
    predicted = learn.linear_prediction(model, BASE_FEATURES)
    clipped = F.least(F.greatest(predicted, F.lit(L.RATE_MIN)), F.lit(L.RATE_MAX))
    return _filled(rows, train, GAPPY).select(*out_cols, F.round(clipped, 2).alias("taxa_prevista"))


def stream_unit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality and year from the message log: events, mean rounded rate and share
    of critical events."""
    events = risk_events(file_log(spark, data_dir)).where(F.col("id_municipio").isNotNull())
    return events.groupBy("id_municipio", "ano").agg(
        F.count(F.lit(1)).alias("eventos_stream"),
        mean_2dp("taxa_alfabetizacao").alias("taxa_stream"),
        (F.count_if(F.col("risco_alfabetizacao") == L.RISK_LABELS[0]) / F.count(F.lit(1))).alias("pct_critico_stream"),
    )


def target_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a municipality's next result falls short of its 2030 target.

    Trained, by logistic regression, on results with a later one (label: the rate a year
    later is below the municipality's newest 2030 target), from that year's batch features and
    what the message stream measured in the same year. Every result is then scored, including
    held-out municipalities and units with no target yet."""
    feats = unit_features(spark, data_dir)
    newest = feats.groupBy("id_municipio").agg(F.max_by("meta_2030", F.when(F.col("meta_2030").isNotNull(), F.col("ano"))).alias("meta_2030"))
    rows = (
        _with_next_result(feats.drop("meta_2030"))
        .join(newest, ["id_municipio"], "left")
        .join(stream_unit_features(spark, data_dir), ["id_municipio", "ano"], "left")
        .withColumn("sem_stream", F.col("eventos_stream").isNull().cast("double"))
        .withColumn("rotulo", (F.col("taxa_seguinte") < F.col("meta_2030")).cast("double"))
    )
    rows = _checkpointed(rows)
    gappy = [*GAPPY, "taxa_stream", "pct_critico_stream"]
    features = [*BASE_FEATURES, "taxa_stream", "pct_critico_stream", "sem_stream"]
    train = rows.where((F.col("conjunto") == "treino") & F.col("rotulo").isNotNull())
    out_cols = ["id_municipio", "serie", "ano", "taxa_alfabetizacao", "meta_2030", "taxa_seguinte", "conjunto", "rotulo"]
    known = train.agg(F.count_distinct("rotulo").alias("classes"), F.avg("rotulo").alias("share")).first()
    if known["classes"] < 2:
        prob = F.lit(known["share"]).cast("double")
        return rows.select(*out_cols, prob.alias("prob_risco"), (prob >= 0.5).alias("em_risco"))
    model = learn.fit_logistic(_filled(train, train, gappy), features, "rotulo")
    scored = _filled(rows, train, gappy).select(*out_cols, learn.logistic_probability(model, features).alias("prob_risco"))
    return scored.select(*out_cols, F.round("prob_risco", 4).alias("prob_risco"), (F.col("prob_risco") >= 0.5).alias("em_risco"))


def vulnerability_clustering(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Group each municipality's latest result per grade by vulnerability: k-means on
    standardised rate, target gap and level shares; clusters are numbered 1 (most
    vulnerable, lowest mean rate) to k."""
    feats = unit_features(spark, data_dir)
    latest = _checkpointed(greatest_per_key(feats, ["id_municipio", "serie"], ["ano"]))
    n = latest.count()
    if n == 0:
        return latest.select("id_municipio", "serie", "ano", "taxa_alfabetizacao", "gap_meta_2025").withColumns(
            {"cluster": F.lit(None).cast("int"), "nivel_vulnerabilidade": F.lit(None).cast("int")}
        )
    features = ["taxa_alfabetizacao", "gap_meta_2025", *L.LEVELS]
    filled = _filled(latest, latest, GAPPY)
    model = learn.fit_kmeans(filled, features, min(k, n))
    clustered = filled.select(
        "id_municipio", "serie", "ano", "taxa_alfabetizacao", F.when(F.col("sem_meta") == 0, F.col("gap_meta_2025")).alias("gap_meta_2025"),
        learn.nearest_centre(model, features).cast("int").alias("cluster"),
    )
    order = clustered.groupBy("cluster").agg(F.avg("taxa_alfabetizacao").alias("_m"))
    order = order.withColumn("nivel_vulnerabilidade", F.row_number().over(Window.orderBy("_m", "cluster")).cast("int"))
    return clustered.join(order.select("cluster", "nivel_vulnerabilidade"), ["cluster"])
