"""Exact ranks and quantiles per group, without collecting a whole group in one task.

The input is a histogram: one row per group and distinct finite value, with a count. Spark's exact
`percentile` would gather each group's histogram in one task's memory instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, log1p, signum, when

_BUCKETS_PER_LOG_UNIT = 1024


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add `<count>_up_to`, the inclusive running sum ordered by value, and `<count>_total`.

    Values go into log-scale buckets about 0.1% wide, and only bucket totals are sorted per group.
    Each bucket is then summed independently, starting from a header row that holds the sum of the
    preceding buckets. Null keys are grouped like any other key.
    """
    value = col(value_col)
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = histogram.withColumn("band", bucket)

    group_window = Window.partitionBy(*keys)
    headers = (
        bucketed.groupBy(*keys, "band")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
        .select(
            *keys,
            "band",
            lit(True).alias("header"),
            *(
                (F.sum(c).over(group_window.orderBy("band")) - col(c)).alias(c)
                for c in count_cols
            ),
            *(F.sum(c).over(group_window).alias(f"{c}_total") for c in count_cols),
        )
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy(value.asc_nulls_first())
    return (
        bucketed.unionByName(headers, allowMissingColumns=True)
        .select(
            *histogram.columns,
            "header",
            *(F.sum(c).over(bucket_window).alias(f"{c}_up_to") for c in count_cols),
            *(
                F.max(f"{c}_total").over(bucket_window).alias(f"{c}_total")
                for c in count_cols
            ),
        )
        .filter(col("header").isNull())
        .drop("header")
    )


def interpolate_quantile(value_col: str, count_col: str, quantile: float) -> Column:
    """Build a quantile aggregate over the output of `with_cumulative_counts`.

    It takes the value at the 0-based rank `quantile` * (n - 1), interpolating linearly between
    adjacent ranks. The result is null for a group whose counts are all 0.
    """
    rank = (col(f"{count_col}_total") - 1) * quantile

    def value_at(index: Column) -> Column:
        return F.min(
            when(
                (col(count_col) > 0) & (col(f"{count_col}_up_to") > index),
                col(value_col),
            )
        )

    lower = value_at(floor(rank))
    upper = value_at(ceil(rank))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `quantiles`, such as {"median": 0.5}, as columns for each group that has a value."""
    histogram = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n"))
    )
    return (
        with_cumulative_counts(histogram, keys, value_col, ["n"])
        .groupBy(*keys)
        .agg(
            *(
                interpolate_quantile(value_col, "n", q).alias(name)
                for name, q in quantiles.items()
            )
        )
    )
