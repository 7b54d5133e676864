"""Report queries over stored tables. Each takes a Spark session and the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date

from weighbridge.operators.columns import derive_measures
from weighbridge.operators.gate import build_gate_report, first_failed_rule, tally
from weighbridge.operators.rules import range_rules
from weighbridge.reports import (
    catalogue,
    defects,
    duplicates,
    limits,
    profile,
    requests,
    runs,
)
from weighbridge.schema import KEY_COLUMNS, MEASURE_UNITS, WEIGHT_UNITS
from weighbridge.sources.grid import make_year_grid
from weighbridge.sources.tables import read_table
from weighbridge.specs import WEIGHT_LIMITS, curate, curate_with_year_text, weight_rules

# Requests


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed request, its reason, and whether a retry of its make and year succeeded."""
    return requests.failures(read_table(spark, data_dir, "api_responses", spread=True))


def nonempty_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts for successful, non-empty responses. An empty one is not an error."""
    return requests.filter_non_empty_responses(
        read_table(spark, data_dir, "api_responses", spread=True)
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode successful response bodies without a schema, into one row per record and key."""
    return requests.explode_response_fields(
        read_table(spark, data_dir, "api_responses", spread=True)
    )


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each make and year has records, is empty, failed or was never requested."""
    grid_df = make_year_grid(read_table(spark, data_dir, "manufacturers"))
    return requests.compute_cell_coverage(
        grid_df, read_table(spark, data_dir, "api_responses", spread=True)
    )


def response_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose make or year does not match the request."""
    return requests.find_mismatched_records(
        read_table(spark, data_dir, "api_responses", spread=True)
    )


# Parsing


def cast_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw year string and its parsed integer value."""
    curated_df = curate_with_year_text(read_table(spark, data_dir, "raw_specs"))
    return curated_df.select("make", "model", "year_text", "year")


def parse_weight_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's two raw weight strings and their parsed values in kilograms."""
    raw_df = read_table(spark, data_dir, "raw_specs")
    return derive_measures(raw_df.select("make", "model", *WEIGHT_UNITS), WEIGHT_UNITS)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ten raw measure strings and their parsed values, each in its own unit."""
    raw_df = read_table(spark, data_dir, "raw_specs", spread=True)
    return derive_measures(raw_df.select(*KEY_COLUMNS, *MEASURE_UNITS), MEASURE_UNITS)


# Data quality


def weight_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return motorcycles that weigh less than the minimum or more than the maximum."""
    return defects.find_out_of_range_records(read_table(spark, data_dir, "raw_specs"))


def below_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return motorcycles that weigh strictly less than the minimum."""
    return (
        weight_violations(spark, data_dir)
        .filter(col("rule") == "below_min")
        .drop("rule")
    )


def above_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return motorcycles that weigh strictly more than the maximum."""
    return (
        weight_violations(spark, data_dir)
        .filter(col("rule") == "above_max")
        .drop("rule")
    )


def offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights that violate a limit, including duplicates."""
    return weight_violations(spark, data_dir).select("rule", "total_weight_kg")


def _weight_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = weight_rules(WEIGHT_LIMITS.minimum, WEIGHT_LIMITS.maximum)
    return build_gate_report(
        tally(curate(read_table(spark, data_dir, "raw_specs")), rules), rules
    )


def any_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each weight limit, whether any record violates it."""
    return _weight_limit_report(spark, data_dir).select("rule", "broken")


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that violate each weight limit."""
    return _weight_limit_report(spark, data_dir).select("rule", "n_rows")


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable weight strings with their occurrence counts."""
    return defects.count_malformed_weight_texts(
        read_table(spark, data_dir, "raw_specs")
    )


def repair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest kilogram values for weights malformed only in case, spacing, comma or unit."""
    return defects.suggest_weight_repairs(read_table(spark, data_dir, "raw_specs"))


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that are missing a make, model, parseable year or type."""
    return defects.find_incomplete_records(read_table(spark, data_dir, "raw_specs"))


def weight_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose dry weight, total weight and stated pounds are inconsistent."""
    return defects.find_inconsistent_weights(read_table(spark, data_dir, "raw_specs"))


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings that exceed a 256-byte warehouse column and how they would be truncated."""
    return defects.find_oversized_texts(read_table(spark, data_dir, "raw_specs"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 20 invalid records per rule and model year for manual review."""
    return defects.sample_invalid_records(read_table(spark, data_dir, "raw_specs"))


def duplicate_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate motorcycle listings, including spelling variants."""
    return duplicates.find_duplicate_listings(read_table(spark, data_dir, "raw_specs"))


def consolidate_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate duplicates into the most complete record per make, model and year."""
    return duplicates.consolidate_duplicates(read_table(spark, data_dir, "raw_specs"))


# Limits


def rule_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the records against each rule in the `range_rules` table."""
    rules_df = read_table(spark, data_dir, "range_rules")
    return limits.evaluate_range_rules(
        read_table(spark, data_dir, "raw_specs"), rules_df
    )


def limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and makes that each candidate pair of weight limits would reject."""
    return limits.sweep_limits(read_table(spark, data_dir, "raw_specs"))


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weights that are within the fixed limits but are outliers for their type."""
    return limits.find_outliers_by_type(read_table(spark, data_dir, "raw_specs"))


def clipped_weight_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive weight limits per type by sigma clipping until no outliers remain."""
    return limits.compute_sigma_clipped_limits(read_table(spark, data_dir, "raw_specs"))


def events_range_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the range gate to the events table, validating each day and event type as a batch."""
    rules = range_rules("value", 0.1, 300)
    batch_keys = [to_date("ts").alias("event_day"), "event_type"]
    return (
        tally(read_table(spark, data_dir, "events"), rules, by=batch_keys)
        .withColumn("outcome", coalesce(first_failed_rule(rules), lit("passed")))
        .withColumnsRenamed({"below_min": "n_below", "above_max": "n_above"})
    )


# Profiling


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing values, distinct values, maximum length and mode."""
    return profile.compute_column_statistics(read_table(spark, data_dir, "raw_specs"))


def infer_snapshot_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys and value types in the snapshot files with the declared schema."""
    return profile.profile_json_fields(
        read_table(spark, data_dir, "snapshot_files", spread=True)
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of both weights per type, including the tails, to help set limits."""
    return profile.estimate_weight_quantiles(read_table(spark, data_dir, "raw_specs"))


def approx_distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct model counts, both per model year and cumulatively."""
    return profile.estimate_distinct_models(read_table(spark, data_dir, "raw_specs"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's most frequent values to reveal skewed makes and placeholders."""
    return profile.estimate_frequent_values(
        read_table(spark, data_dir, "raw_specs", spread=True)
    )


# Run history


def refresh_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's violation counts, outcome and which run the target served afterwards."""
    runs_df = read_table(spark, data_dir, "refresh_runs")
    return runs.build_run_log(runs_df, read_table(spark, data_dir, "run_specs"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specifications added, removed or changed between consecutive snapshots."""
    return runs.diff_snapshots(read_table(spark, data_dir, "run_specs"))


def run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in row count, missing weights and weight distribution between runs."""
    return runs.compute_drift(read_table(spark, data_dir, "run_specs"))


def violation_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each motorcycle first violated a rule, and whether it was fixed or dropped."""
    return runs.compute_violation_spans(read_table(spark, data_dir, "run_specs"))


# Catalogue


def weight_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up model counts, weight coverage and weight statistics by make and year."""
    return catalogue.summarize_weights(
        read_table(spark, data_dir, "raw_specs", spread=True)
    )


def model_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weight changes between model years, which point to facelifts or typos."""
    return catalogue.find_weight_changes(read_table(spark, data_dir, "raw_specs"))


def fill_missing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing weight from the nearest year of the same model."""
    return catalogue.impute_weights_from_nearest_year(
        read_table(spark, data_dir, "raw_specs")
    )


def power_to_weight_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten motorcycles with the most power per kilogram in each type and model year."""
    return catalogue.rank_by_power_to_weight(read_table(spark, data_dir, "raw_specs"))


def platform_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed and rebadged models into families by shared engine and chassis measures."""
    return catalogue.families(read_table(spark, data_dir, "raw_specs"))
