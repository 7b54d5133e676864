"""Motorcycle catalogue reports: weight statistics, rankings and model families."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    lag,
    last,
    least,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from weighbridge.operators.columns import derive_measures
from weighbridge.operators.components import connected_components
from weighbridge.operators.joins import join_skewed, top_n_per_group
from weighbridge.operators.quantiles import with_cumulative_counts, interpolate_quantile
from weighbridge.operators.rules import Limits
from weighbridge.schema import KEY_COLUMNS, MEASURE_UNITS
from weighbridge.specs import (
    WEIGHT_LIMITS,
    get_records_with_complete_keys,
    get_valid_records,
)
from weighbridge.storage import materialize

# Two models share a platform if they match on all of these columns.
PLATFORM_COLUMNS = ("bore_stroke", "wheelbase", "total_length")


def summarize_weights(raw_df: DataFrame, limits: Limits = WEIGHT_LIMITS) -> DataFrame:
    """Compute counts and exact weight statistics of valid records by make and year, with subtotals.

    Valid records always have a make and a year, so a null in either column marks a subtotal row.
    """
    valid_df = materialize(
        get_valid_records(raw_df, limits).select(
            *KEY_COLUMNS, col("total_weight_kg").alias("kg")
        )
    )
    # Emit the grand total row even when there are no valid records.
    default_total_df = raw_df.sparkSession.range(1).select(lit(0).alias("n_rows"))
    metrics_df = (
        _model_counts(valid_df)
        .unionByName(_weight_statistics(valid_df), allowMissingColumns=True)
        .unionByName(default_total_df, allowMissingColumns=True)
    )
    counts = (
        coalesce(F.sum(c), lit(0)).alias(c) for c in ("n_rows", "n_models", "n_weighed")
    )
    stats = (F.max(c).alias(c) for c in ("min_kg", "max_kg", "mean_kg", "median_kg"))
    has_make = col("make").isNotNull()
    has_year = col("year").isNotNull()
    grain = (
        when(has_make & has_year, "make_year")
        .when(has_make, "make")
        .when(has_year, "year")
        .otherwise("all")
    )
    return (
        metrics_df.groupBy("make", "year")
        .agg(*counts, *stats)
        .select(grain.alias("grain"), "*")
    )


def _model_counts(df: DataFrame) -> DataFrame:
    """Count rows and distinct models by make and year, with subtotals.

    Models are deduplicated per year and across all years. The counts are additive across makes.
    """
    return (
        df.groupingSets([KEY_COLUMNS, ["make", "model"]], *KEY_COLUMNS)
        .count()
        .groupingSets([["make", "year"], ["year"]], "make", "year")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_models"))
    )


def _weight_statistics(df: DataFrame) -> DataFrame:
    weight, count = col("kg"), col("count")
    grouping_sets = [["make", "year", "kg"], ["make", "kg"], ["year", "kg"], ["kg"]]
    # Pre-aggregate by weight so that the four grouping sets expand only the distinct weights.
    counts_df = df.filter(weight.isNotNull()).groupBy(*grouping_sets[0]).count()
    histogram_df = counts_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum(count).alias("count")
    )
    return (
        with_cumulative_counts(histogram_df, ["make", "year"], "kg", ["count"])
        .groupBy("make", "year")
        .agg(
            F.sum(count).alias("n_weighed"),
            F.min(weight).alias("min_kg"),
            F.max(weight).alias("max_kg"),
            (F.sum(weight * count) / F.sum(count)).alias("mean_kg"),
            interpolate_quantile("kg", "count", 0.5).alias("median_kg"),
        )
    )


def find_weight_changes(raw_df: DataFrame) -> DataFrame:
    """Return model years whose max weight differs from the model's previous year with a weight."""
    model_window = Window.partitionBy("make", "model").orderBy("year")
    weight = col("weight_kg")
    prev_weight = col("prev_kg")
    return (
        get_records_with_complete_keys(raw_df)
        .groupBy(*KEY_COLUMNS)
        .agg(F.max("total_weight_kg").alias("weight_kg"))
        .filter(weight.isNotNull())
        .withColumns(
            {
                "prev_year": lag("year").over(model_window),
                "prev_kg": lag(weight).over(model_window),
            }
        )
        .filter(weight != prev_weight)
        .withColumn("change_kg", weight - prev_weight)
    )


def impute_weights_from_nearest_year(
    raw_df: DataFrame, limits: Limits = WEIGHT_LIMITS
) -> DataFrame:
    """For each model year with missing weights, impute an in-range weight from the nearest year.

    Ties are broken by the earlier year, then the lower weight. Records are aggregated to one row
    per model year, and forward and backward fills find the nearest donor year of the same model
    without a self-join.
    """
    weight = col("total_weight_kg")
    year = col("year").cast("long")
    model_years_df = (
        get_records_with_complete_keys(raw_df)
        .groupBy(*KEY_COLUMNS)
        .agg(
            count_if(weight.isNull()).alias("n_missing"),
            F.min(when(limits.contain(weight), weight)).alias("filled_kg"),
        )
    )
    candidate = when(
        col("filled_kg").isNotNull(),
        struct("filled_kg", col("year").alias("donor_year")),
    )
    model_window = Window.partitionBy("make", "model")
    candidates_df = model_years_df.withColumns(
        {
            "earlier": last(candidate, ignorenulls=True).over(
                model_window.orderBy("year")
            ),
            "later": last(candidate, ignorenulls=True).over(
                model_window.orderBy(desc("year"))
            ),
        }
    )
    later_is_nearer = col("later.donor_year") - year < year - col("earlier.donor_year")
    donor = when(later_is_nearer, col("later")).otherwise(coalesce("earlier", "later"))
    return (
        candidates_df.filter(col("n_missing") > 0)
        .withColumn("donor", donor)
        .select(*KEY_COLUMNS, "n_missing", "donor.*")
    )


def rank_by_power_to_weight(
    raw_df: DataFrame, top_n: int = 10, limits: Limits = WEIGHT_LIMITS
) -> DataFrame:
    """Return the `top_n` valid models by power-to-weight ratio for each type and model year."""
    power_df = derive_measures(
        get_valid_records(raw_df, limits), {"power": MEASURE_UNITS["power"]}
    )
    ratio = when(col("power_hp") > 0, try_divide("power_hp", "total_weight_kg"))
    models_df = (
        power_df.groupBy("type", *KEY_COLUMNS)
        .agg(F.max(ratio).alias("hp_per_kg"))
        .dropna()
    )
    ranked_df = top_n_per_group(
        models_df, ["type", "year"], [desc("hp_per_kg"), "make", "model"], top_n
    )
    return ranked_df.select("type", "year", "rank_no", "make", "model", "hp_per_kg")


def families(raw_df: DataFrame) -> DataFrame:
    """Assign each model to a family: a connected component of models linked by shared platforms.

    A family is named after the make and model that sort first. Nodes are platforms and edges come
    from models with multiple platforms, so a platform with millions of models is still one node.
    """
    model_keys = ["make", "model"]
    has_platform = least(*(coalesce(name, lit("")) for name in PLATFORM_COLUMNS)) != ""
    platform = when(has_platform, to_json(array(*PLATFORM_COLUMNS)))
    listings_df = materialize(
        raw_df.dropna(subset=model_keys)
        .select(*model_keys, *PLATFORM_COLUMNS)
        .distinct()
        .select(*model_keys, platform.alias("platform"))
    )
    # Map each model to its minimum platform key, or to an isolated node if it has no platform.
    node = coalesce(F.min("platform"), to_json(array(*model_keys)))
    models_df = materialize(listings_df.groupBy(*model_keys).agg(node.alias("node")))
    edges_df = (
        join_skewed(listings_df, models_df, model_keys)
        .select("platform", "node")
        .toDF("a", "b")
    )
    members_df = materialize(
        join_skewed(models_df, connected_components(edges_df), ["node"], "left").select(
            *model_keys, coalesce("component", "node").alias("family")
        )
    )
    per_make_df = members_df.groupBy("family", col("make").alias("family_make")).agg(
        F.min("model").alias("family_model"), F.count("*").alias("n_models")
    )
    per_family_df = per_make_df.groupBy("family").agg(
        F.min(struct("family_make", "family_model")).alias("lowest"),
        F.sum("n_models").alias("n_models"),
        F.count("*").alias("n_makes"),
    )
    return join_skewed(members_df, per_family_df, ["family"]).select(
        "make", "model", "lowest.*", "n_models", "n_makes"
    )
