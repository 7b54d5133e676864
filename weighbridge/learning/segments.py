"""Cluster and compare models by engine size, power and weight, ignoring their type labels."""

from __future__ import annotations

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)

from weighbridge.learning.features import SIZE_COLUMNS, compute_model_sizes
from weighbridge.operators.neighbours import find_cross_group_neighbours
from weighbridge.storage import materialize

logger = logging.getLogger(__name__)

Centres = list[list[float]]

_AXES = range(len(SIZE_COLUMNS))
# K-means has converged once no centre moves by more than this fraction of its size.
_TOLERANCE = 1e-3


def find_nearest_competitors(raw_df: DataFrame, k: int = 5) -> DataFrame:
    """Return each model's exact `k` nearest neighbours by size among models of other makes."""
    items_df = compute_model_sizes(raw_df).select(
        struct("make", "model").alias("item"), xxhash64("make").alias("group"), "point"
    )
    return find_cross_group_neighbours(items_df, k).select(
        "item.*",
        "rank_no",
        col("other.make").alias("other_make"),
        col("other.model").alias("other_model"),
        "distance",
    )


def cluster_by_size(
    raw_df: DataFrame, k: int = 8, seed: int = 0, max_steps: int = 1_000
) -> DataFrame:
    """Assign each model a k-means `segment_no`, numbered in ascending order of engine size.

    Iterates until convergence, and logs a warning if `max_steps` is reached first.
    """
    models_df = materialize(compute_model_sizes(raw_df))
    points_df = models_df.select("point")
    centres = [row.point for row in points_df.distinct().take(k + 1)]
    if len(centres) > k:
        features_df = points_df.select(array_to_vector("point").alias("features"))
        kmeans_model = KMeans(k=k, seed=seed, tol=_TOLERANCE, maxIter=max_steps).fit(
            features_df
        )
        if kmeans_model.summary.numIter >= max_steps:
            logger.warning("The segments had not settled after %d steps.", max_steps)
        centres = [centre.tolist() for centre in kmeans_model.clusterCenters()]
        if sum(size > 0 for size in kmeans_model.summary.clusterSizes) < k:
            centres = reseed_empty_clusters(points_df, centres, k)
    segment_no = _nearest_centre(sorted(centres))["segment_no"]
    return models_df.select(
        "make", "model", *SIZE_COLUMNS, segment_no.alias("segment_no")
    )


def reseed_empty_clusters(points_df: DataFrame, centres: Centres, k: int) -> Centres:
    """Continue k-means until `k` clusters are non-empty. Requires at least `k` distinct points.

    An empty cluster is reseeded at the point farthest from its assigned centre.
    """
    while True:
        clusters = (
            points_df.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.segment_no")
            .agg(
                array(*(avg(col("point")[axis]) for axis in _AXES)).alias("mean"),
                F.max(struct("nearest.gap", "point")).alias("worst"),
            )
            .collect()
        )
        new_centres = sorted(cluster.mean for cluster in clusters)
        if len(new_centres) < k:
            new_centres.append(max(cluster.worst for cluster in clusters).point)
        elif max(map(math.dist, new_centres, centres)) <= _TOLERANCE:
            return centres
        centres = new_centres


def _nearest_centre(centres: Centres) -> Column:
    """Return the squared distance (`gap`) and `segment_no` of the centre nearest to `point`."""

    def score_centre(centre: Column, segment_no: Column) -> Column:
        squared_distance = sum(
            (col("point")[axis] - centre[axis]) ** 2 for axis in _AXES
        )
        return struct(squared_distance.alias("gap"), segment_no.alias("segment_no"))

    return array_min(transform(lit(centres).cast("array<array<double>>"), score_centre))
