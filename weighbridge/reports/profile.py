"""Profile a table before loading, using exact statistics or single-pass sketch estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    char_length,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from weighbridge.functions.json_text import field_types
from weighbridge.operators.columns import melt
from weighbridge.schema import RAW_COLUMNS
from weighbridge.sources.records import explode_json_arrays
from weighbridge.specs import PARSED_WEIGHTS, curate, get_records_with_complete_keys

PERMILLES = (1, 10, 250, 500, 750, 990, 999)

# A KLL sketch of this size has a rank error of at most 0.0002 with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384
# 2 ** 14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# This many counters per 1 / min_share keeps the frequency error below a tenth of min_share.
_COUNTERS_PER_SHARE = 40
_SKETCHES_PER_MERGE = 1_000


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Compute exact null, empty and distinct counts, max length and mode for each string column.

    Ties for the mode go to the value that sorts first. Every column gets a row, even if the table
    is empty.
    """
    value, count = col("value"), col("n")
    all_columns_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("n")
    )
    counts_df = (
        melt(df, df.columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    is_non_empty = value != ""
    return (
        counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), count).otherwise(0)).alias("n_null"),
            F.sum(when(value == "", count).otherwise(0)).alias("n_empty"),
            F.sum(when(is_non_empty, count).otherwise(0)).alias("n_filled"),
            count_if(is_non_empty).alias("n_distinct"),
            F.max(coalesce(char_length(value), lit(0))).alias("max_chars"),
            F.min(when(is_non_empty, struct(-count, value)))["value"].alias(
                "top_value"
            ),
            F.max(when(is_non_empty, count).otherwise(0)).alias("top_count"),
        )
    )


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Return counts and first/last seen times for each field and JSON type in snapshot files.

    `declared` indicates whether the field is in the raw schema. `files` must have a unique
    `file_id`, a `stored_at` and the file's `content`.
    """
    records_df = explode_json_arrays(files, "content", keep=["file_id", "stored_at"])
    return (
        records_df.select(
            "file_id", "stored_at", inline(field_types(col("record_json")))
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("n_records"),
            count_distinct("file_id").alias("n_files"),
            F.min("stored_at").alias("first_seen"),
            F.max("stored_at").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(*RAW_COLUMNS))
    )


def estimate_weight_quantiles(
    raw_df: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate dry and total weight quantiles per type. Each estimate is an observed value.

    Sketches are merged in two stages so that no single task merges the sketches of all partitions.
    """
    probabilities = lit([permille / 1000 for permille in permilles])
    permille_estimates = arrays_zip(lit(list(permilles)), "estimates")
    sketch = kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE)
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    return (
        melt(curate(raw_df), list(PARSED_WEIGHTS.values()), keep=["type"])
        .filter(col("value").isNotNull())
        .withColumn("merge_no", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("type", "column_name", "merge_no")
        .agg(F.count("*").alias("n_values"), sketch.alias("sketch"))
        .groupBy("type", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            kll_sketch_get_quantile_double(merged_sketch, probabilities).alias(
                "estimates"
            ),
        )
        .select("*", inline(permille_estimates).alias("permille", "estimate_kg"))
        .select("type", "column_name", "permille", "n_values", "estimate_kg")
    )


def estimate_distinct_models(raw_df: DataFrame) -> DataFrame:
    """Estimate the distinct model count per model year and cumulatively through each year.

    The cumulative estimate merges one small HLL sketch per year, so records are scanned only once.
    """
    model_hash = xxhash64("make", "model")
    per_year_df = (
        get_records_with_complete_keys(raw_df)
        .groupBy("year")
        .agg(
            F.count("*").alias("n_rows"),
            hll_sketch_agg(model_hash, _DISTINCT_SKETCH_BITS).alias("models"),
        )
    )
    cumulative_sketch = hll_union_agg("models").over(Window.orderBy("year"))
    return per_year_df.select(
        "year",
        "n_rows",
        _estimate_distinct_count(col("models")).alias("est_models"),
        _estimate_distinct_count(cumulative_sketch).alias("est_models_to_date"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Return a distinct count estimate that is independent of insertion order.

    An unmerged HLL sketch gives an order-dependent estimate, so union it with itself first.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_frequent_values(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate counts for values that make up roughly `min_share` or more of a string column.

    Values at or above `min_share` are always returned, and values below half of it never are. Each
    task builds one fixed-size sketch per column, so raw values are never shuffled. Sketches are
    merged in two stages so that no single task merges the sketches of all partitions.
    """
    cutoff = min_share * 0.75
    num_counters = math.ceil(_COUNTERS_PER_SHARE / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = expr(f"approx_top_k_accumulate(value, {num_counters})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {num_counters})")
    top_values = call_function("approx_top_k_estimate", merged_sketch, lit(top_k))
    return (
        melt(df, df.columns)
        .filter(col("value").isNotNull())
        .withColumn("merge_no", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("column_name", "merge_no")
        .agg(F.count("*").alias("n_values"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("n_values").alias("n_values"), top_values.alias("top"))
        .select(
            "column_name", "n_values", inline("top").alias("value_text", "est_count")
        )
        .filter(col("est_count") >= col("n_values") * cutoff)
        .select("column_name", "value_text", "n_values", "est_count")
    )
