"""Evaluate configured and candidate range limits, and derive limits from the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)

from weighbridge.functions.parsing import is_malformed, parse_quantity
from weighbridge.operators.clipping import sigma_clip
from weighbridge.operators.columns import melt
from weighbridge.operators.joins import broadcast_join_if_small
from weighbridge.operators.quantiles import exact_quantiles
from weighbridge.operators.rules import Limits
from weighbridge.schema import KEY_COLUMNS
from weighbridge.specs import WEIGHT_LIMITS, curate

CANDIDATE_MINIMA = range(30, 81, 5)
CANDIDATE_MAXIMA = range(300, 901, 50)

FENCE_IQRS = 1.5
FENCE_MARGIN_KG = 0.001
_QUARTILES = {"q1_kg": 0.25, "q3_kg": 0.75}

# All-null placeholder for columns that a rule references but the table does not have.
_ABSENT_COLUMN = "_absent"


def evaluate_range_rules(raw_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Evaluate range rules against raw records and return one row of counts per `rule_id`.

    Each rule has a column_name, a unit, a type (null for all types) and two limits (null for
    unbounded). Records are scanned once, for the referenced columns only, and pre-aggregated to
    counts per distinct value before the join with the rules, so additional rules are cheap.
    """
    column_name = col("column_name")
    text = col("value")
    count = col("n")
    column_exists = column_name.isin(raw_df.columns)
    # Safe to collect: the result is bounded by the number of columns in the table.
    column_names_df = rules_df.filter(column_exists).select(column_name).distinct()
    referenced_columns = sorted(name for (name,) in column_names_df.collect())
    value_counts_df = (
        melt(
            raw_df.withColumns(
                {"scope": col("type"), _ABSENT_COLUMN: lit(None).cast("string")}
            ),
            [*referenced_columns, _ABSENT_COLUMN],
            keep=["scope"],
        )
        .groupBy("column_name", "scope", "value")
        .agg(F.count("*").alias("n"))
        .withColumn("scope", explode(array_distinct(array("scope", lit(None)))))
        .select(struct("column_name", "scope").alias("subject"), text, count)
    )
    join_key = struct(
        when(column_exists, column_name).otherwise(_ABSENT_COLUMN).alias("column_name"),
        col("type").alias("scope"),
    )
    parsed_value = col("number")
    count_conditions = {
        "n_rows": lit(True),
        "n_absent": text.isNull() | (text == ""),
        "n_malformed": is_malformed(text, parsed_value),
        "n_below": parsed_value < col("min_limit"),
        "n_above": parsed_value > col("max_limit"),
    }
    rule_counts_df = (
        broadcast_join_if_small(
            value_counts_df, rules_df.withColumn("subject", join_key), ["subject"]
        )
        .withColumn("number", parse_quantity(text, col("unit")))
        .groupBy("rule_id")
        .agg(
            *(
                F.sum(when(condition, count)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    passed = col("n_malformed") + col("n_below") + col("n_above") == 0
    all_rules_df = rules_df.select("rule_id").join(rule_counts_df, "rule_id", "left")
    return all_rules_df.fillna(0).withColumn("passed", passed)


def sweep_limits(
    raw_df: DataFrame,
    minima: Sequence[int] = CANDIDATE_MINIMA,
    maxima: Sequence[int] = CANDIDATE_MAXIMA,
) -> DataFrame:
    """Count the rows and makes each pair of candidate limits would reject, ignoring null weights.

    Weights are bucketed by the loosest minimum and maximum they violate, so the number of buckets
    is bounded by the candidates. Rows and makes are counted per bucket, and every pair of limits
    is then evaluated from those counts.
    """
    weight = col("total_weight_kg")
    bucket_columns = {
        "under": coalesce(*(when(weight < limit, limit) for limit in sorted(minima))),
        "over": coalesce(
            *(when(weight > limit, limit) for limit in sorted(maxima)[::-1])
        ),
    }
    per_make_df = (
        curate(raw_df)
        .withColumns(bucket_columns)
        .groupBy("make", *bucket_columns)
        .agg(F.count(weight).alias("n_rows"))
        .groupBy("make")
        .agg(
            collect_list(
                struct(*bucket_columns, "n_rows", lit(0).alias("n_makes"))
            ).alias("of_rows"),
            struct(
                F.min("under").alias("under"),
                F.max("over").alias("over"),
                lit(0).cast("long").alias("n_rows"),
                col("make").isNotNull().cast("int").alias("n_makes"),
            ).alias("of_make"),
        )
    )
    buckets_df = (
        per_make_df.select(inline(concat("of_rows", array("of_make"))))
        .groupBy(*bucket_columns)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_makes").alias("n_makes"))
        .agg(
            collect_list(struct(*bucket_columns, "n_rows", "n_makes")).alias("classes")
        )
    )
    below_min = (col("under") <= col("min_limit")).eqNullSafe(True)
    above_max = (col("over") >= col("max_limit")).eqNullSafe(True)

    def sum_if(column_name: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column_name))), lit(0))

    return (
        buckets_df.select(inline_outer("classes"))
        .withColumn("min_limit", explode(lit(sorted(set(minima)))))
        .withColumn("max_limit", explode(lit(sorted(set(maxima)))))
        .groupBy("min_limit", "max_limit")
        .agg(
            sum_if("n_rows", below_min).alias("n_below"),
            sum_if("n_rows", above_max).alias("n_above"),
            sum_if("n_rows", ~below_min & ~above_max).alias("n_within"),
            sum_if("n_makes", below_min | above_max).alias("n_makes_blocked"),
        )
    )


def find_outliers_by_type(
    raw_df: DataFrame, limits: Limits = WEIGHT_LIMITS
) -> DataFrame:
    """Return records that are within the fixed limits but outside the IQR fences for their type."""
    weight = col("total_weight_kg")
    q1 = col("q1_kg")
    q3 = col("q3_kg")
    in_range_df = curate(raw_df).filter(
        col("type").isNotNull() & limits.contain(weight)
    )
    quartiles_df = exact_quantiles(in_range_df, ["type"], "total_weight_kg", _QUARTILES)
    fence_offset = (q3 - q1) * FENCE_IQRS
    side = when(weight < q1 - fence_offset - FENCE_MARGIN_KG, "low").when(
        weight > q3 + fence_offset + FENCE_MARGIN_KG, "high"
    )
    return (
        broadcast_join_if_small(in_range_df, quartiles_df, ["type"])
        .select(*KEY_COLUMNS, "type", weight, q1, q3, side.alias("side"))
        .filter(col("side").isNotNull())
    )


def compute_sigma_clipped_limits(raw_df: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute weight limits per type: mean +/- `sigmas` standard deviations, excluding outliers."""
    mean = col("mean")
    margin = col("deviation") * sigmas
    return sigma_clip(curate(raw_df), "type", "total_weight_kg", sigmas).select(
        "type",
        "n_values",
        "n_rounds",
        "n_kept",
        mean.alias("mean_kg"),
        (mean - margin).alias("low_kg"),
        (mean + margin).alias("high_kg"),
    )
