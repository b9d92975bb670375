import random

import numpy as np
from pyspark.sql import functions as F

from indicata.operators import learn
from indicata.plans import models


def test_linear_fit_equals_least_squares(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        a, b = rng.uniform(0, 100), rng.uniform(0, 1)
        rows.append((a, b, 3.0 + 0.5 * a - 2.0 * b + rng.gauss(0, 1)))
    df = spark.createDataFrame(rows, "a double, b double, y double")
    model = learn.fit_linear(df, ["a", "b"], "y")
    lr = model.stages[-1]
    X = np.array([[1.0, r[0], r[1]] for r in rows])
    y = np.array([r[2] for r in rows])
    coef = np.linalg.lstsq(X, y, rcond=None)[0]
    assert np.allclose([lr.intercept, *lr.coefficients.toArray()], coef, atol=1e-6)
    pred = df.select(learn.linear_prediction(model, ["a", "b"]).alias("p")).collect()
    assert np.allclose([r["p"] for r in pred], X @ coef, atol=1e-6)


def test_kmeans_assigns_each_row_to_its_nearest_centre(spark):
    rng = random.Random(8)
    rows = [(rng.gauss(c, 1.0), rng.gauss(c, 1.0)) for c in (0, 10, 20) for _ in range(50)]
    df = spark.createDataFrame(rows, "a double, b double")
    model = learn.fit_kmeans(df, ["a", "b"], 3)
    centres = np.array(model.stages[-1].clusterCenters())
    mean, std = model.stages[1].mean.toArray(), model.stages[1].std.toArray()
    out = df.select("a", "b", learn.nearest_centre(model, ["a", "b"]).alias("cluster")).collect()
    for r in out:
        v = (np.array([r["a"], r["b"]]) - mean) / std
        assert int(np.argmin(((centres - v) ** 2).sum(axis=1))) == r["cluster"]
    assert len({r["cluster"] for r in out}) == 3


def test_model_jobs_cover_every_feature_row(spark, sf001):
    feats = models.unit_features(spark, sf001)
    n = feats.count()
    assert feats.select("id_municipio", "serie", "ano").distinct().count() == n
    reg = models.rate_regression(spark, sf001)
    assert reg.count() == n
    held = reg.where(F.col("conjunto") == "teste").select(
        F.avg((F.col("taxa_seguinte") - F.col("taxa_prevista")) ** 2).alias("error"), F.var_pop("taxa_seguinte").alias("spread")
    ).first()
    assert held["error"] < held["spread"]
    risk = models.target_risk_classifier(spark, sf001)
    assert risk.count() == n
    assert risk.where((F.col("prob_risco") < 0) | (F.col("prob_risco") > 1)).count() == 0
    clusters = models.vulnerability_clustering(spark, sf001)
    latest = feats.groupBy("id_municipio", "serie").count().count()
    assert clusters.count() == latest
    means = {r["nivel_vulnerabilidade"]: r["m"] for r in clusters.groupBy("nivel_vulnerabilidade").agg(F.avg("taxa_alfabetizacao").alias("m")).collect()}
    ordered = [means[k] for k in sorted(means)]
    assert ordered == sorted(ordered)
