"""Segment patients by healthcare usage."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.functions.measures import sum_money
from batchstar.runtime import (
    run_concurrently,
    materialise_counted,
    materialise_with_metrics,
)

USAGE_FEATURES = ("stays", "bed_days", "total_cost")

# Grid cells per standard deviation.
_GRID_RESOLUTION = 20
# MLlib ignores weights when initialising centroids, so high-weight cells are replicated until
# each row represents at most 1 / _PIECES of all patients.
_PIECES = 20_000
_KMEANS_RESTARTS = 4


def segment_patients(stays: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each patient's stays, bed days, cost and `segment`, numbered from 0 (lowest usage).

    Segments are k-means clusters of the three features, each transformed with ln(1 + x) and
    standardised. Centroids are fitted on a fine grid of weighted cells, whose size depends on the
    spread of the features, not the patient count. Each patient is assigned to the nearest centroid.
    """
    log_features = {name: F.log1p(name) for name in USAGE_FEATURES}
    usage, metrics = materialise_with_metrics(
        stays.groupBy("patient_id").agg(
            F.count("*").alias("stays"),
            F.sum(F.greatest("stay_days", F.lit(0))).alias("bed_days"),
            sum_money(F.greatest("treatment_cost", F.lit(0))).alias("total_cost"),
        ),
        patients=F.count("*"),
        **{
            name: F.array(F.avg(value), F.stddev_pop(value))
            for name, value in log_features.items()
        },
    )
    features = [
        _standardise(value, *metrics[name]) for name, value in log_features.items()
    ]
    squared_distances = [
        sum(
            (feature - centre) * (feature - centre)
            for feature, centre in zip(features, centroid)
        )
        for centroid in _fit_centroids(
            usage, metrics["patients"], features, num_segments
        )
    ]
    nearest_index = (
        F.array_position(
            F.array(*squared_distances), F.array_min(F.array(*squared_distances))
        )
        - 1
    )
    return usage.withColumn("segment", nearest_index.cast("int"))


def _standardise(value: Column, mean: float | None, stddev: float | None) -> Column:
    return (value - mean) / stddev if stddev else F.lit(0.0)


def _fit_centroids(
    df: DataFrame, row_count: int, features: list[Column], num_segments: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means restart, sorted by ascending usage."""
    cells, cell_count = materialise_counted(
        df.groupBy(
            F.array(*[F.floor(feature * _GRID_RESOLUTION) for feature in features])
        ).agg(
            F.array(*map(F.avg, features)).alias("mean"),
            (F.count("*") / row_count).alias("share"),
        )
    )
    if cell_count <= num_segments:
        return sorted((cell.mean for cell in cells.collect()), key=sum) or [
            [0.0] * len(features)
        ]

    replica_count = F.ceil(F.col("share") * _PIECES)
    train_df = cells.select(
        array_to_vector("mean").alias("features"),
        (F.col("share") / replica_count).alias("weight"),
        F.explode(F.sequence(F.lit(1), replica_count)),
    )
    estimators = [
        KMeans(k=num_segments, weightCol="weight", seed=seed, maxIter=50, tol=0.01)
        for seed in range(_KMEANS_RESTARTS)
    ]
    models = run_concurrently(
        df.sparkSession, *[partial(estimator.fit, train_df) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )
