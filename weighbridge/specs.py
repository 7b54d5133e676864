"""Curation transforms for motorcycle records, and the validation rules applied before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from weighbridge.functions.parsing import parse_int
from weighbridge.operators.columns import derive_measures, measure_name
from weighbridge.operators.joins import first_per_group
from weighbridge.operators.rules import (
    Limits,
    Rule,
    filter_valid_rows,
    range_rules,
    parseable_rule,
    required_rule,
)
from weighbridge.schema import KEY_COLUMNS, REQUIRED_COLUMNS, WEIGHT_UNITS

# Plausible range for the total weight of a motorcycle, in kilograms.
WEIGHT_LIMITS = Limits(45, 600)

# Label used for this catalogue's records in alert messages.
RECORD_LABEL = "motorcycles"

PARSED_WEIGHTS = {
    column: measure_name(column, unit) for column, unit in WEIGHT_UNITS.items()
}


def curate(raw_df: DataFrame) -> DataFrame:
    """Parse `year` as an integer and add `dry_weight_kg` and `total_weight_kg`.

    All rows and other columns are preserved. Unparseable values become null and are reported by
    the validation rules.
    """
    return derive_measures(
        raw_df.withColumn("year", parse_int(col("year"))), WEIGHT_UNITS
    )


def curate_with_year_text(raw_df: DataFrame) -> DataFrame:
    """Apply `curate`, keeping the raw year as `year_text` so that rejected rows can be repaired."""
    return curate(raw_df.withColumn("year_text", col("year")))


def weight_rules(minimum: float | Column, maximum: float | Column) -> list[Rule]:
    """Return the min and max rules for curated total weight. Dry weight is not range-checked."""
    return range_rules("total_weight_kg", minimum, maximum, label="weight", unit="kg")


def _ordered_rules(minimum: float | Column, maximum: float | Column) -> list[Rule]:
    return [
        parseable_rule(PARSED_WEIGHTS, "malformed_weight"),
        *weight_rules(minimum, maximum),
        required_rule(REQUIRED_COLUMNS),
    ]


def spec_rules(limits: Limits = WEIGHT_LIMITS) -> list[Rule]:
    """Return validation rules in order: malformed_weight, below_min, above_max, missing_required."""
    return _ordered_rules(limits.minimum, limits.maximum)


def spec_rules_per_run() -> list[Rule]:
    """Like `spec_rules`, but use the per-run `min_weight_limit` and `max_weight_limit` columns."""
    return _ordered_rules(col("min_weight_limit"), col("max_weight_limit"))


def get_valid_records(raw_df: DataFrame, limits: Limits = WEIGHT_LIMITS) -> DataFrame:
    """Return the curated records that pass all validation rules."""
    return filter_valid_rows(curate(raw_df), spec_rules(limits))


def get_records_with_complete_keys(raw_df: DataFrame) -> DataFrame:
    """Return the curated records with a non-null make, model and parsed year."""
    return curate(raw_df).dropna(subset=KEY_COLUMNS)


def newest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the last-fetched delivery per make, model and year. Highest delivery_id wins ties."""
    return first_per_group(
        deliveries, KEY_COLUMNS, [desc("fetched_at"), desc("delivery_id")]
    )
