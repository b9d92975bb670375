"""Feature tables and Spark ML models for municipality results.

Features are built with DataFrame joins and aggregations; models are Spark ML
estimators, which train by distributed aggregation (normal equations, gradient
statistics, k-means cost) rather than on one machine. Fitted models score rows through
native column expressions built from their coefficients and centres.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def fit_linear(train: DataFrame, features: Sequence[str], label: str, reg: float = 0.0) -> PipelineModel:
    """Least-squares regression of ``label`` on ``features`` (normal-equation solver)."""
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction", regParam=reg, solver="normal")
    return Pipeline(stages=[assembler(features), lr]).fit(train)


def fit_logistic(
    train: DataFrame, features: Sequence[str], label: str, reg: float = 0.01, max_iter: int = 30
) -> PipelineModel:
    """Logistic regression on standardised features. Every optimiser iteration is one
    distributed pass, so the iteration cap bounds the job's cost."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="scaled", labelCol=label, regParam=reg, maxIter=max_iter, tol=1e-5)
    return Pipeline(stages=[assembler(features), scaler, lr]).fit(train)


def fit_kmeans(rows: DataFrame, features: Sequence[str], k: int, seed: int = 7) -> PipelineModel:
    """K-means on standardised features."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    km = KMeans(featuresCol="scaled", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    return Pipeline(stages=[assembler(features), scaler, km]).fit(rows)


def _scaled(model: PipelineModel, features: Sequence[str]) -> list[Column]:
    """The standardised features of a fitted pipeline as column expressions (a feature
    with zero spread scales to 0, as the fitted scaler does)."""
    scaler = model.stages[1]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    return [
        (F.col(c) - float(m)) / float(sd) if sd > 0 else F.lit(0.0) for c, m, sd in zip(features, mean, std)
    ]


def linear_prediction(model: PipelineModel, features: Sequence[str]) -> Column:
    """The fitted regression as a native expression: intercept + sum of coef * feature.
    Scoring this way stays inside whole-stage code generation (no UDF per row)."""
    lr = model.stages[-1]
    terms = [F.col(c) * float(w) for c, w in zip(features, lr.coefficients.toArray())]
    return sum(terms, F.lit(float(lr.intercept)))


def logistic_probability(model: PipelineModel, features: Sequence[str]) -> Column:
    """Probability of the positive class from a fitted standardise-then-logistic
    pipeline, as a native expression."""
    lr = model.stages[-1]
    z = sum((x * float(w) for x, w in zip(_scaled(model, features), lr.coefficients.toArray())), F.lit(float(lr.intercept)))
    return 1.0 / (1.0 + F.exp(-z))


def nearest_centre(model: PipelineModel, features: Sequence[str]) -> Column:
    """Index of the nearest fitted k-means centre in standardised space, as a native
    expression (ties go to the lower index, as in Spark's k-means)."""
    xs = _scaled(model, features)
    pairs = []
    for k, centre in enumerate(model.stages[-1].clusterCenters()):
        d = sum(((x - float(c)) * (x - float(c)) for x, c in zip(xs, centre)), F.lit(0.0))
        pairs.append(F.struct(d.alias("d"), F.lit(k).alias("k")))
    return F.array_min(F.array(*pairs))["k"]

