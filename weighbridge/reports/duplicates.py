"""Detect and consolidate duplicate motorcycle listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from weighbridge.functions.text import fingerprint, name_key
from weighbridge.operators.joins import split_unique_and_duplicates
from weighbridge.schema import DETAIL_COLUMNS, KEY_COLUMNS
from weighbridge.specs import get_records_with_complete_keys


def find_duplicate_listings(raw_df: DataFrame) -> DataFrame:
    """Return model years with multiple records, ignoring case, spaces and hyphens in names.

    `n_spellings` counts distinct make and model spellings, and `n_versions` counts distinct
    specifications. One version means the specifications are identical; more indicate a conflict.
    """
    keys = ["make_key", "model_key", "year"]
    listings_df = get_records_with_complete_keys(raw_df).select(
        name_key(col("make")).alias("make_key"),
        name_key(col("model")).alias("model_key"),
        *KEY_COLUMNS,
        "total_weight_kg",
        fingerprint(DETAIL_COLUMNS).alias("details"),
    )
    _, duplicates_df = split_unique_and_duplicates(listings_df, keys)
    return (
        duplicates_df.groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("make", "model").alias("n_spellings"),
            count_distinct("details").alias("n_versions"),
            F.min("total_weight_kg").alias("min_kg"),
            F.max("total_weight_kg").alias("max_kg"),
        )
        .filter(col("n_rows") > 1)
    )


def consolidate_duplicates(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by make, model and year, keeping each column's most frequent non-empty value.

    Ties go to the value that sorts first, and `n_conflicts` counts columns with conflicting values.
    Most keys have a single record, so only the duplicates are exploded and aggregated.
    """
    records_df = get_records_with_complete_keys(raw_df).select(
        *KEY_COLUMNS, array(*DETAIL_COLUMNS).alias("details")
    )
    unique_df, duplicates_df = split_unique_and_duplicates(records_df, KEY_COLUMNS)
    unique_with_counts_df = unique_df.withColumns(
        {"n_rows": lit(1), "n_conflicts": lit(0)}
    )
    detail_exprs = (
        f"nullif(details[{i}], '') AS {name}" for i, name in enumerate(DETAIL_COLUMNS)
    )
    return unique_with_counts_df.unionByName(
        _select_most_frequent_values(duplicates_df)
    ).selectExpr(*KEY_COLUMNS, *detail_exprs, "n_rows", "n_conflicts")


def _select_most_frequent_values(df: DataFrame) -> DataFrame:
    """Return the non-empty mode at each `details` index per key, with row and conflict counts."""
    value = col("value")
    value_counts_df = (
        df.select(*KEY_COLUMNS, posexplode_outer("details").alias("place", "value"))
        .groupBy(*KEY_COLUMNS, "place", value)
        .agg(count("*").alias("votes"))
    )
    modes_df = value_counts_df.groupBy(*KEY_COLUMNS, "place").agg(
        F.min(when(value != "", struct(-col("votes"), value)))["value"].alias("value"),
        F.sum("votes").alias("n_rows"),
        (count_if(value != "") > 1).alias("contested"),
    )
    return modes_df.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_list(struct("place", value)))["value"].alias("details"),
        F.max("n_rows").alias("n_rows"),
        count_if("contested").cast("int").alias("n_conflicts"),
    )
