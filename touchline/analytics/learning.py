"""Fit models with Spark MLlib and return them as native column expressions.

This keeps scoring inside whole-stage code generation. Fitted parameters are rounded so that
floating-point differences caused by task completion order don't affect the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    exp,
    lit,
    stddev_pop,
    struct,
    when,
)

from touchline.operators.projections import project
from touchline.session import run_concurrently

DECIMALS = 8
RIDGE_PENALTY = 1e-3
# Lower bound on class probabilities, which keeps log loss finite.
MIN_PROBABILITY = 1e-6
# Partitioning for k-means depends only on the data, so results are the same on any Spark cluster.
POINTS_PER_TASK = 250_000
MIN_TASKS = 8
# k-means can converge to a poor local optimum, so try several seeds and keep the best model.
CLUSTERING_ATTEMPTS = 3


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    double_value = value.cast("double")
    return when(F.abs(double_value) < math.inf, double_value)


def standardize_features(df: DataFrame, feature_cols: Sequence[str]) -> list[Column]:
    """Return each feature's z-score over ``df``. Missing values and constant features map to 0."""
    values = [finite_or_null(col(name)) for name in feature_cols]
    moments = df.agg(
        *(struct(avg(value), stddev_pop(value)) for value in values)
    ).first()
    scaled_features = []
    for value, (mean, stddev) in zip(values, moments, strict=True):
        scale = round(stddev or 0.0, DECIMALS)
        z_score = (value - round(mean, DECIMALS)) / scale if scale else lit(None)
        scaled_features.append(coalesce(z_score, lit(0.0)))
    return scaled_features


def fit_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a ridge regression and return a non-null prediction, or 0 if there are no valid labels."""
    labeled_df = train_df.withColumn("label", finite_or_null(label)).where(
        col("label").isNotNull()
    )
    if labeled_df.isEmpty():
        return lit(0.0)
    scaled_features = standardize_features(labeled_df, feature_cols)
    estimator = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    model = estimator.fit(
        project(labeled_df, "label", features=_assemble_vector(scaled_features))
    )
    return _linear_predictor(scaled_features, model.coefficients, model.intercept)


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column, num_classes: int
) -> list[Column]:
    """Fit a logistic regression and return probabilities for classes 0 to ``num_classes - 1``."""
    scaled_features = standardize_features(train_df, feature_cols)
    labeled_df = project(
        train_df, label=label.cast("double"), features=_assemble_vector(scaled_features)
    )
    # Laplace smoothing: add one mean-valued example per class so unseen classes remain possible.
    prior_df = project(
        train_df.sparkSession.range(num_classes, numPartitions=1),
        label=col("id").cast("double"),
        features=_assemble_vector([lit(0.0)] * len(scaled_features)),
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=RIDGE_PENALTY, tol=1e-4
    )
    model = estimator.fit(labeled_df.union(prior_df))
    weights = zip(
        model.coefficientMatrix.toArray(), model.interceptVector.toArray(), strict=True
    )
    logits = [
        _linear_predictor(scaled_features, row, intercept) for row, intercept in weights
    ]
    probabilities = (
        1 / sum(exp(other - logit) for other in logits) for logit in logits
    )
    return [
        MIN_PROBABILITY + (1 - num_classes * MIN_PROBABILITY) * p for p in probabilities
    ]


def fit_clusters(
    df: DataFrame, feature_cols: Sequence[str], key_col: str, k: int
) -> Column:
    """Fit k-means and return each row's cluster ID, numbered in sorted centroid order.

    Initialization depends on partitioning and row order, so the data is repartitioned and sorted
    by ``key_col``, which must be unique.
    """
    point_count = df.count()
    if not point_count:
        return lit(0)
    num_partitions = max(math.ceil(point_count / POINTS_PER_TASK), MIN_TASKS)
    scaled_features = standardize_features(df, feature_cols)
    partitioned_df = df.repartition(num_partitions, key_col).sortWithinPartitions(
        key_col
    )
    vectors_df = project(partitioned_df, features=_assemble_vector(scaled_features))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, initSteps=k, maxIter=100).fit(vectors_df)

    models = run_concurrently(df.sparkSession, fit_kmeans, range(CLUSTERING_ATTEMPTS))
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        centroid.round(DECIMALS).tolist() for centroid in best_model.clusterCenters()
    )
    distances = array(
        *(_squared_distance(scaled_features, centroid) for centroid in centroids)
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _assemble_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*features))


def _linear_predictor(
    features: Sequence[Column], weights: Iterable[float], intercept: float
) -> Column:
    terms = (
        value * round(float(w), DECIMALS)
        for value, w in zip(features, weights, strict=True)
    )
    return sum(terms, lit(round(float(intercept), DECIMALS)))


def _squared_distance(features: Sequence[Column], centroid: Sequence[float]) -> Column:
    return sum(
        (value - coord) ** 2 for value, coord in zip(features, centroid, strict=True)
    )
