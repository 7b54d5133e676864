"""Detect multivariate outliers, even when each individual measure is within range.

A record is scored by its Mahalanobis distance to the best-fitting motorcycle type, using its
non-null measures. All types are candidates regardless of sample size, so rare types and mislabelled
records are not penalised. Inconsistent combinations are, such as a scooter's weight with a touring
bike's engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    cbrt,
    coalesce,
    col,
    exp,
    get,
    lit,
    nullif,
    sqrt,
    when,
)

from weighbridge.learning.features import FEATURE_UNITS, known_type, log_measures
from weighbridge.learning.type_model import TypeModel
from weighbridge.schema import KEY_COLUMNS
from weighbridge.specs import curate
from weighbridge.storage import materialize

ANOMALY_THRESHOLD = 4.5

_FEATURE_NAMES = list(FEATURE_UNITS)


def score_anomalies(
    raw_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each record with its `anomaly_score` and its most anomalous measure.

    Scores are in standard deviations and comparable across records with different numbers of
    measures. Records with no measures get a null score. For `suspect_column`, `suspect_value` is
    the observed value and `expected_value` is the value predicted from the other measures.
    """
    output_columns = [*KEY_COLUMNS, "type"]
    type_label = coalesce(known_type(), lit("")).alias("kind")
    features_df = materialize(
        curate(raw_df).select(
            *output_columns, type_label, log_measures(_FEATURE_NAMES).alias("measures")
        )
    )
    distances_df = TypeModel.fit(features_df, len(_FEATURE_NAMES)).explain(features_df)

    n_measures = array_size(array_compact("measures"))
    degrees_of_freedom = nullif(n_measures, lit(0))
    # The Wilson-Hilferty transformation maps a chi-squared distance to a standard normal score.
    variance = 2 / (9 * degrees_of_freedom)
    score = (cbrt(col("distance") / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    suspect_index = when(n_measures > 0, col("suspect").cast("int"))
    return distances_df.select(
        *output_columns,
        n_measures.alias("n_measures"),
        score.alias("anomaly_score"),
        coalesce(score > threshold, lit(False)).alias("is_anomaly"),
        get(lit(_FEATURE_NAMES), suspect_index).alias("suspect_column"),
        F.round(exp(get("measures", suspect_index)), 3).alias("suspect_value"),
        F.round(exp("expected"), 3).alias("expected_value"),
    )
