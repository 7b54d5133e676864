"""Predict missing weights and types with models trained on the records that have them.

One model year is held out of training so that every result can be evaluated: compare predicted
and actual values on the rows whose `row_role` is "test".
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    ln,
    when,
    zip_with,
)

from weighbridge.learning.features import (
    FEATURE_UNITS,
    RobustScaler,
    impute_missing_scores,
    known_type,
    log_measures,
    row_role,
)
from weighbridge.learning.type_model import TypeModel
from weighbridge.operators.rules import Limits
from weighbridge.schema import KEY_COLUMNS
from weighbridge.specs import WEIGHT_LIMITS, curate
from weighbridge.storage import materialize

TEST_YEAR = 2022


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("row_role") == "train")


def _with_z_scores(df: DataFrame, n_measures: int) -> DataFrame:
    """Add `scores`: the `measures` standardised by a scaler fitted on the training rows."""
    scaler = RobustScaler.of(_filter_training_rows(df), n_measures)
    return df.withColumn("scores", scaler.scores(col("measures")))


def predict_weights(
    raw_df: DataFrame, test_year: int = TEST_YEAR, limits: Limits = WEIGHT_LIMITS
) -> DataFrame:
    """Return each record with `predicted_kg` from a log-linear regression on its other measures.

    Dry weight is by far the strongest predictor when present, so records with and without it get
    separate coefficients. Both sets are fitted together in a single pass.
    """
    feature_names = [name for name in FEATURE_UNITS if name != "total_weight"]
    weight = col("total_weight_kg")
    split = row_role(when(limits.contain(weight), weight), test_year)
    output_columns = [*KEY_COLUMNS, "total_weight_kg", "row_role"]
    measures_df = materialize(
        curate(raw_df)
        .withColumn("row_role", split)
        .select(*output_columns, log_measures(feature_names).alias("measures"))
    )
    if _filter_training_rows(measures_df).isEmpty():
        return measures_df.select(
            *output_columns, lit(None).cast("double").alias("predicted_kg")
        )

    scores = impute_missing_scores(col("scores"))
    zero_padding = lit([0.0] * len(feature_names))
    has_dry_weight = col("scores")[feature_names.index("dry_weight")].isNotNull()
    features = when(has_dry_weight, concat(scores, zero_padding, lit([1.0]))).otherwise(
        concat(zero_padding, scores, lit([0.0]))
    )
    features_df = _with_z_scores(measures_df, len(feature_names)).withColumns(
        {"features": array_to_vector(features), "label": ln(weight)}
    )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        _filter_training_rows(features_df)
    )
    clipped_prediction = greatest(
        least(exp("prediction"), lit(limits.maximum)), lit(limits.minimum)
    )
    return model.transform(features_df).select(
        *output_columns, clipped_prediction.alias("predicted_kg")
    )


def predict_types(raw_df: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Return each record with `predicted_type` from linear discriminant analysis of its measures.

    Any type in the training set can be predicted. The fit is closed-form and needs no iteration.
    """
    feature_names = list(FEATURE_UNITS)
    output_columns = [*KEY_COLUMNS, "known_type", "row_role"]
    measures_df = materialize(
        curate(raw_df)
        .withColumn("known_type", known_type())
        .withColumn("row_role", row_role(col("known_type"), test_year))
        .select(*output_columns, log_measures(feature_names).alias("measures"))
    )
    valid_measures = zip_with(
        "measures", "scores", lambda value, score: when(score.isNotNull(), value)
    )
    features_df = _with_z_scores(measures_df, len(feature_names)).select(
        *output_columns,
        col("known_type").alias("kind"),
        valid_measures.alias("measures"),
    )
    model = TypeModel.fit(_filter_training_rows(features_df), len(feature_names))
    return model.explain(features_df).select(
        *output_columns, col("likeliest").alias("predicted_type")
    )
