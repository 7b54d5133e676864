"""Machine learning jobs on the `raw_specs` table. Each takes a session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weighbridge.learning.anomalies import score_anomalies
from weighbridge.learning.names import resolve_canonical_names
from weighbridge.learning.predict import predict_types, predict_weights
from weighbridge.learning.segments import find_nearest_competitors, cluster_by_size
from weighbridge.sources.tables import read_table


def predict_total_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's total weight, for imputing missing, unparseable and outlier values."""
    return predict_weights(read_table(spark, data_dir, "raw_specs", spread=True))


def predict_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's type, for imputing this required column where it is missing."""
    return predict_types(read_table(spark, data_dir, "raw_specs", spread=True))


def spec_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the models into eight segments by engine size, power and weight."""
    return cluster_by_size(read_table(spark, data_dir, "raw_specs"))


def similar_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's five nearest neighbours of other makes by engine size, power and weight."""
    return find_nearest_competitors(read_table(spark, data_dir, "raw_specs"))


def spec_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's multivariate anomaly score and identify its most anomalous measure."""
    return score_anomalies(read_table(spark, data_dir, "raw_specs", spread=True))


def resolve_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each spelling to a canonical make and model using names and specifications."""
    return resolve_canonical_names(read_table(spark, data_dir, "raw_specs"))
