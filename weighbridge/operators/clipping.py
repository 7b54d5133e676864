"""Sigma clipping: iteratively remove outliers from each group until convergence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    sqrt,
    stddev_pop,
)

from weighbridge.operators.joins import MaterializedTable
from weighbridge.storage import materialize, release, temporary_steps

# A value that differs from nine equal values is exactly three standard deviations from the mean,
# and must be retained regardless of floating-point rounding.
_TIE_MARGIN = 1 + 1e-12

_LOWEST_EXPONENT, _HIGHEST_EXPONENT = -1074, 1023


def sigma_clip(
    df: DataFrame, key_col: str, value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Clip outliers per non-null key; return n_values, n_rounds, n_kept, mean and deviation.

    Each iteration removes values more than `sigmas` population standard deviations from the mean.
    `n_rounds` counts the iterations that removed values; `mean` and `deviation` describe the
    retained values. The input is first aggregated into a histogram. The retained values are always
    a contiguous range of it, so each iteration is one aggregation over the unconverged groups.
    """
    if sigmas < 1:
        raise ValueError("Clipping closer than one deviation can remove every value.")
    values = df.select(key_col, col(value_col).alias("value")).dropna()
    histogram = materialize(values.groupBy(key_col, "value").agg(count("*").alias("n")))
    threshold = col("deviation") * sigmas * _TIE_MARGIN
    lower_bound = greatest("lowest", col("mean") - threshold)
    upper_bound = least("highest", col("mean") + threshold)
    has_outliers = (col("lowest") < lower_bound) | (col("highest") > upper_bound)

    initial_counts = {"n_values": col("n_kept"), "n_rounds": lit(0)}
    stats = MaterializedTable.of(
        _compute_moments(histogram, [key_col]).withColumns(initial_counts)
    )
    while not stats.rows.filter(has_outliers).isEmpty():
        with temporary_steps() as keep:
            unconverged = stats.join_to(histogram, [key_col]).filter(has_outliers)
            inliers = unconverged.filter(col("value").between(lower_bound, upper_bound))
            next_round = inliers.withColumn("n_rounds", col("n_rounds") + 1)
            clipped_stats = _compute_moments(
                next_round, [key_col, "n_values", "n_rounds"]
            )
            previous_stats, stats = stats, MaterializedTable.of(
                clipped_stats.unionByName(stats.rows.filter(~has_outliers))
            )
            keep(stats.rows)
        release(previous_stats.rows)
    release(histogram)
    return stats.rows.select(
        key_col, "n_values", "n_rounds", "n_kept", "mean", "deviation"
    )


def _compute_moments(histogram: DataFrame, keys: list[str]) -> DataFrame:
    """Compute n_kept, lowest, highest, mean and deviation per group, for values of any magnitude.

    Values are bucketed by magnitude and count, scaled by a power of two (`unit`) and aggregated.
    The few partial aggregates are then merged in the group's largest unit, so no square overflows.
    """
    exponent = greatest(floor(log2(F.abs("value"))), lit(_LOWEST_EXPONENT))
    scaled = col("value") / col("unit")
    bucket_size = col("n_values_alike")
    partial_stats = (
        histogram.withColumn(
            "unit", F.pow(2.0, least(exponent, lit(_HIGHEST_EXPONENT)))
        )
        .groupBy(*keys, "unit", "n")
        .agg(
            F.sum("n").alias("n_values_alike"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            avg(scaled).alias("mean"),
            stddev_pop(scaled).alias("deviation"),
        )
    )
    group_window = Window.partitionBy(*keys)
    scale_factor = col("unit") / col("largest_unit")
    mean_sq_deviation = col("deviation") ** 2 + (col("mean") - col("overall")) ** 2
    mean = least(
        greatest(F.max("overall") * F.max("unit"), F.min("lowest")), F.max("highest")
    )
    return (
        partial_stats.withColumn("largest_unit", F.max("unit").over(group_window))
        .withColumns({name: col(name) * scale_factor for name in ("mean", "deviation")})
        .withColumn("share", bucket_size / F.sum(bucket_size).over(group_window))
        .withColumn("overall", F.sum(col("share") * col("mean")).over(group_window))
        .groupBy(*keys)
        .agg(
            F.sum(bucket_size).alias("n_kept"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            mean.alias("mean"),
            (sqrt(F.sum(col("share") * mean_sq_deviation)) * F.max("unit")).alias(
                "deviation"
            ),
        )
    )
