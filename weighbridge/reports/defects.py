"""Row-level and value-level data quality reports for raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from weighbridge.functions.parsing import (
    KG_PER_POUND,
    is_malformed,
    parse_quantity,
    quoted_pounds,
    repair_weight_kg,
)
from weighbridge.functions.text import fingerprint, truncate_to_bytes
from weighbridge.operators.columns import melt
from weighbridge.operators.joins import top_n_per_group
from weighbridge.operators.rules import Limits, required_rule, explode_violations
from weighbridge.schema import KEY_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS, WEIGHT_UNITS
from weighbridge.specs import (
    WEIGHT_LIMITS,
    curate,
    curate_with_year_text,
    spec_rules,
    weight_rules,
)
from weighbridge.storage import materialize

DEFAULT_TEXT_BYTES = 256
POUNDS_TOLERANCE_KG = 0.5


def find_out_of_range_records(
    raw_df: DataFrame, limits: Limits = WEIGHT_LIMITS
) -> DataFrame:
    """Return records whose total weight is outside the limits, with the violated `rule`."""
    violations_df = explode_violations(
        curate(raw_df), weight_rules(limits.minimum, limits.maximum)
    )
    return violations_df.select(*KEY_COLUMNS, "total_weight_kg", "rule")


def _find_malformed_weights(raw_df: DataFrame) -> DataFrame:
    text = col("raw_text")
    weights_df = melt(raw_df, list(WEIGHT_UNITS), keep=["make"]).withColumnRenamed(
        "value", "raw_text"
    )
    return weights_df.filter(is_malformed(text, parse_quantity(text, "kg")))


def count_malformed_weight_texts(raw_df: DataFrame) -> DataFrame:
    """Count rows and distinct makes for each malformed weight string, per column."""
    return (
        _find_malformed_weights(raw_df)
        .groupBy("column_name", "raw_text")
        .agg(count("*").alias("n_rows"), count_distinct("make").alias("n_makes"))
    )


def suggest_weight_repairs(
    raw_df: DataFrame, limits: Limits = WEIGHT_LIMITS
) -> DataFrame:
    """Return each malformed weight string with a suggested value in kilograms, if unambiguous."""
    return (
        _find_malformed_weights(raw_df)
        .groupBy("raw_text")
        .agg(count("*").alias("n_values"))
        .withColumn("repaired_kg", repair_weight_kg(col("raw_text")))
        .withColumn(
            "in_range", coalesce(limits.contain(col("repaired_kg")), lit(False))
        )
    )


def find_incomplete_records(raw_df: DataFrame) -> DataFrame:
    """Return records the target would reject for null required columns, listed in `missing`."""
    rule = required_rule(REQUIRED_COLUMNS)
    rejected_df = curate_with_year_text(raw_df).filter(rule.broken)
    return rejected_df.select(
        "make", "model", "year_text", "type", rule.evidence.alias("missing")
    )


def find_inconsistent_weights(raw_df: DataFrame) -> DataFrame:
    """Return one row per record and weight consistency `issue`.

    `dry_above_total` means the dry weight exceeds the total weight. `pounds_disagree` means the
    total weight's pound and kilogram values differ by more than the tolerance.
    """
    dry_kg = col("dry_weight_kg")
    total_kg = col("total_weight_kg")
    pounds = col("total_pounds")
    issues = array(
        when(dry_kg > total_kg, "dry_above_total"),
        when(
            F.abs(total_kg - pounds * KG_PER_POUND) > POUNDS_TOLERANCE_KG,
            "pounds_disagree",
        ),
    )
    return (
        curate(raw_df)
        .withColumn("total_pounds", quoted_pounds(col("total_weight")))
        .select(*KEY_COLUMNS, explode(issues).alias("issue"), dry_kg, total_kg, pounds)
        .filter(col("issue").isNotNull())
    )


def find_oversized_texts(
    raw_df: DataFrame, max_bytes: int = DEFAULT_TEXT_BYTES
) -> DataFrame:
    """Return strings longer than `max_bytes`, with the truncated value in `fitted_text`."""
    text_columns = [name for name in RAW_COLUMNS if name != "year"]
    oversized_df = raw_df.filter(greatest(*map(octet_length, text_columns)) > max_bytes)
    value = col("value")
    return (
        melt(
            oversized_df.withColumn("key", struct(*KEY_COLUMNS)),
            text_columns,
            keep=["key"],
        )
        .filter(octet_length(value) > max_bytes)
        .select(
            "key.*",
            "column_name",
            octet_length(value).alias("n_bytes"),
            char_length(value).alias("n_chars"),
            truncate_to_bytes(value, max_bytes).alias("fitted_text"),
        )
    )


def sample_invalid_records(
    raw_df: DataFrame,
    per_stratum: int = 20,
    seed: int = 0,
    limits: Limits = WEIGHT_LIMITS,
) -> DataFrame:
    """Return a uniform sample of distinct invalid records, stratified by rule and model year.

    Records are ranked by a seeded hash of their content, so the sample is deterministic regardless
    of row order, partitioning or task retries.
    """
    record_hash = fingerprint(
        ["year_text" if name == "year" else name for name in RAW_COLUMNS]
    )
    output_columns = ["make", "model", "type", *WEIGHT_UNITS]
    violations_df = materialize(
        explode_violations(curate_with_year_text(raw_df), spec_rules(limits))
        .select(
            struct("rule", "year").alias("stratum"),
            record_hash.alias("record"),
            *output_columns,
        )
        .distinct()
    )
    sort_keys = [xxhash64(lit(seed), "stratum", "record"), "record"]
    sample_df = top_n_per_group(
        violations_df, ["stratum"], sort_keys, per_stratum, rank="draw_no"
    )
    counts_df = violations_df.groupBy("stratum").agg(count("*").alias("n_stratum"))
    return sample_df.join(counts_df, "stratum").select(
        "stratum.*", "draw_no", "n_stratum", *output_columns
    )
