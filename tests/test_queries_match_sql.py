"""Test that each deterministic query returns the same rows as its reference SQL in DuckDB."""

import pytest

from tests.support import assert_matches_sql
from weighbridge.operators import joins
from weighbridge.plans import expected_sql as plans_sql
from weighbridge.plans import queries as plans
from weighbridge.reports import expected_sql as reports_sql
from weighbridge.reports import queries as reports
from weighbridge.streaming import expected_sql as streaming_sql
from weighbridge.streaming import queries as streaming

SQL_BY_QUERY = {
    plans.request_grid: plans_sql.GRID_CELLS,
    plans.rest_scan: plans_sql.FINAL_RESPONSES,
    plans.flatten_responses: plans_sql.RESPONSE_RECORDS,
    plans.extract_snapshot: plans_sql.EXTRACTED_RECORDS,
    plans.refetch_failed_cells: plans_sql.TWO_PASS_RECORDS,
    plans.raw_snapshot_write: plans_sql.RAW_RECORDS,
    plans.json_array_scan: plans_sql.FILE_RECORDS,
    plans.conform_schema: plans_sql.LINE_RECORDS,
    plans.curate_specs: plans_sql.CURATED_RECORDS,
    plans.stage_write: plans_sql.CURATED_RECORDS,
    plans.stage_scan: plans_sql.VALIDATED_LINE_COLUMNS,
    plans.transform_snapshot: plans_sql.CURATED_FILE_RECORDS,
    plans.range_gate: plans_sql.GATE_REPORT,
    plans.alert_text: plans_sql.RUN_ALERT_TEXTS,
    plans.alert_records: plans_sql.RUN_ALERTS,
    plans.ensure_table: plans_sql.TARGET_COLUMNS,
    plans.quarantine_load: plans_sql.RECORD_DESTINATIONS,
    plans.quarantine_release: plans_sql.STATUS_AFTER_REPAIRS,
    plans.lineitem_gated_load: plans_sql.ORDER_LINES_PER_YEAR,
    plans.gated_refresh: plans_sql.REFRESHED_TARGET,
    plans.refresh_replay: plans_sql.LAST_LOADED_RUN,
    plans.cell_gated_refresh: plans_sql.LATEST_VALID_CELLS,
    plans.upsert_specs: plans_sql.MERGED_TARGET,
    plans.spec_history: plans_sql.SPEC_VERSIONS,
    reports.failed_requests: reports_sql.FAILURES,
    reports.nonempty_responses: reports_sql.RESPONSES_WITH_RECORDS,
    reports.json_decode: reports_sql.RETURNED_FIELDS,
    reports.grid_coverage: reports_sql.CELL_COVERAGE,
    reports.response_mismatches: reports_sql.MISMATCHED_RECORDS,
    reports.cast_year: reports_sql.PARSED_YEARS,
    reports.parse_weight_kg: reports_sql.PARSED_WEIGHTS,
    reports.derive_columns: reports_sql.PARSED_MEASURES,
    reports.weight_violations: reports_sql.OUT_OF_RANGE,
    reports.below_min: reports_sql.TOO_LIGHT,
    reports.above_max: reports_sql.TOO_HEAVY,
    reports.offending_values: reports_sql.OUT_OF_RANGE_WEIGHTS,
    reports.any_violation: reports_sql.VIOLATED_LIMITS,
    reports.violation_counts: reports_sql.VIOLATIONS_PER_LIMIT,
    reports.malformed_values: reports_sql.MALFORMED_WEIGHT_TEXTS,
    reports.repair_weights: reports_sql.WEIGHT_REPAIRS,
    reports.required_columns: reports_sql.INCOMPLETE_RECORDS,
    reports.weight_consistency: reports_sql.INCONSISTENT_WEIGHTS,
    reports.overlong_values: reports_sql.OVERSIZED_TEXTS,
    reports.duplicate_specs: reports_sql.DUPLICATE_LISTINGS,
    reports.consolidate_specs: reports_sql.CONSOLIDATED_RECORDS,
    reports.rule_table_report: reports_sql.RULE_RESULTS,
    reports.limit_sweep: reports_sql.REJECTIONS_PER_LIMIT_PAIR,
    reports.weight_outliers: reports_sql.OUTLIERS_BY_TYPE,
    reports.events_range_gate: reports_sql.EVENT_LOAD_OUTCOMES,
    reports.column_profile: reports_sql.COLUMN_STATISTICS,
    reports.infer_snapshot_schema: reports_sql.OBSERVED_FIELDS,
    reports.refresh_run_log: reports_sql.RUN_LOG,
    reports.snapshot_diff: reports_sql.CHANGES_BETWEEN_RUNS,
    reports.run_drift: reports_sql.DRIFT_BETWEEN_RUNS,
    reports.violation_lifetimes: reports_sql.VIOLATION_SPANS,
    reports.weight_rollup: reports_sql.WEIGHT_SUMMARY,
    reports.model_year_changes: reports_sql.WEIGHT_CHANGES,
    reports.fill_missing_weights: reports_sql.WEIGHTS_FROM_NEAREST_YEAR,
    reports.power_to_weight_top: reports_sql.TOP_POWER_TO_WEIGHT,
    reports.platform_families: reports_sql.MODEL_FAMILIES,
    streaming.stream_ingest_responses: streaming_sql.LATEST_RESPONSE_RECORDS,
    streaming.stream_failure_bursts: streaming_sql.FAILURE_BURSTS,
    streaming.stream_quarantine_load: streaming_sql.DELIVERY_DESTINATIONS,
    streaming.stream_gated_batches: streaming_sql.BATCH_OUTCOMES,
    streaming.stream_latest_specs: streaming_sql.LATEST_VALID_SPECS,
    streaming.stream_violation_windows: streaming_sql.WINDOW_COUNTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, any_data_dir, query):
    assert_matches_sql(query(spark, any_data_dir), SQL_BY_QUERY[query], any_data_dir)


@pytest.mark.parametrize(
    "query",
    [
        plans.cell_gated_refresh,
        plans.upsert_specs,
        reports.failed_requests,
        reports.duplicate_specs,
        reports.consolidate_specs,
        reports.platform_families,
    ],
)
def test_query_matches_sql_with_hot_key_handling(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 3)
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        plans.alert_records,
        reports.rule_table_report,
        reports.weight_outliers,
        reports.snapshot_diff,
        streaming.stream_gated_batches,
    ],
)
def test_query_matches_sql_when_lookup_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 8)
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
