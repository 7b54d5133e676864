"""Feature engineering on raw records, shared by the machine learning jobs.

Measures are log-transformed because they scale multiplicatively: doubling engine displacement
corresponds to a percentage increase in weight rather than a fixed number of kilograms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    ln,
    nullif,
    percentile,
    posexplode,
    rint,
    transform,
    when,
    zip_with,
)

from weighbridge.functions.parsing import parse_quantity
from weighbridge.functions.text import fold_case
from weighbridge.operators.columns import derive_measures, measure_name
from weighbridge.operators.rules import Limits
from weighbridge.schema import MEASURE_UNITS
from weighbridge.specs import WEIGHT_LIMITS

FEATURE_UNITS = {
    **MEASURE_UNITS,
    "total_length": "mm",
    "total_height": "mm",
    "total_width": "mm",
    "front_wheel_travel": "mm",
    "rear_wheel_travel": "mm",
}

_SIZE_UNITS = {
    name: MEASURE_UNITS[name] for name in ("displacement", "power", "total_weight")
}
SIZE_COLUMNS = tuple(measure_name(name, unit) for name, unit in _SIZE_UNITS.items())

# Standard deviations between the 5th and 95th percentiles of a normal distribution.
_DEVIATIONS_IN_90_PERCENT = 3.29
# Prevents small differences in a near-constant measure from producing huge z-scores.
_MIN_SPREAD = 0.01
# Percentiles are approximated from a histogram with a relative bin width of 0.2%.
_BINS_PER_LOG_UNIT = 500
# Values more standard deviations than this from the median are treated as data entry errors
# rather than unusual designs.
MAX_PLAUSIBLE_Z_SCORE = 5.0


def log_measures(columns: Sequence[str]) -> Column:
    """Return an array of log-transformed measures, with null for anything but a positive number."""
    units = lit([FEATURE_UNITS[name] for name in columns])
    return zip_with(
        array(*columns), units, lambda text, unit: ln(parse_quantity(text, unit))
    )


def known_type() -> Column:
    """Return the trimmed, lowercased `type` column, or null if it is blank."""
    return nullif(fold_case(col("type")), lit(""))


def row_role(label: Column, test_year: int) -> Column:
    """Assign "fill" to unlabelled rows, "test" to the holdout year and "train" to the rest."""
    is_holdout = col("year") == test_year
    return when(label.isNull(), "fill").when(is_holdout, "test").otherwise("train")


def compute_robust_statistics(
    df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_values`, `centre` and `spread` per group and index (`at`) of the `measures` array.

    Centre and spread are based on percentiles, which makes them robust to outliers.
    """
    binned_value = rint(col("log") * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
    percentiles = percentile("bin", [0.05, 0.5, 0.95], col("count"))
    spread = (percentiles[2] - percentiles[0]) / _DEVIATIONS_IN_90_PERCENT
    return (
        df.select(*group_keys, posexplode("measures").alias("at", "log"))
        .dropna(subset="log")
        .groupBy(*group_keys, "at", binned_value.alias("bin"))
        .count()
        .groupBy(*group_keys, "at")
        .agg(
            F.sum("count").alias("n_values"),
            percentiles[1].alias("centre"),
            greatest(spread, lit(_MIN_SPREAD)).alias("spread"),
        )
    )


@dataclass(frozen=True)
class RobustScaler:
    """Standardises each measure using table-wide statistics from `compute_robust_statistics`."""

    centres: list[float | None]
    spreads: list[float]

    @classmethod
    def of(cls, df: DataFrame, n_measures: int) -> RobustScaler:
        centres = [None] * n_measures
        spreads = [_MIN_SPREAD] * n_measures
        for index, _, centre, spread in compute_robust_statistics(df).collect():
            centres[index], spreads[index] = centre, spread
        return cls(centres, spreads)

    def scores(self, measures: Column) -> Column:
        """Return robust z-scores, with null for missing or implausible measures."""
        centres = lit(self.centres).cast("array<double>")
        spreads = lit(self.spreads)

        def compute_z_score(value: Column, index: Column) -> Column:
            z_score = (value - centres[index]) / spreads[index]
            return when(F.abs(z_score) <= MAX_PLAUSIBLE_Z_SCORE, z_score)

        return transform(measures, compute_z_score)


def impute_missing_scores(scores: Column) -> Column:
    """Replace missing z-scores with 0, which corresponds to the median."""
    return transform(scores, lambda score: coalesce(score, lit(0.0)))


def compute_model_sizes(raw_df: DataFrame, limits: Limits = WEIGHT_LIMITS) -> DataFrame:
    """Compute each model's minimum displacement, power and weight, with their logs as `point`.

    Only records where all three values are plausible are included.
    """
    is_plausible = (
        (col("displacement_ccm") > 0)
        & (col("power_hp") > 0)
        & limits.contain(col("total_weight_kg"))
    )
    return (
        derive_measures(raw_df.dropna(subset=["make", "model"]), _SIZE_UNITS)
        .filter(is_plausible)
        .groupBy("make", "model")
        .agg(*(F.min(name).alias(name) for name in SIZE_COLUMNS))
        .withColumn("point", array(*map(ln, SIZE_COLUMNS)))
    )
