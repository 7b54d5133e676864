"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import get_physical_plan, count_shuffled_rows
from weighbridge.operators.gate import tally
from weighbridge.plans.check import Run, build_spec_gate
from weighbridge.plans.merge import build_version_history
from weighbridge.plans.queries import curate_specs, request_grid
from weighbridge.reports import queries as reports
from weighbridge.session import tune_for_wide_rows
from weighbridge.sinks.alert_log import AlertLog
from weighbridge.sources.responses import parse_response_records
from weighbridge.sources.service import RecordedService
from weighbridge.sources.tables import read_table
from weighbridge.specs import curate, get_valid_records, newest_deliveries, spec_rules


def test_parsing_curation_and_filtering_avoid_python_udfs_and_shuffles(
    spark, sample_dir
):
    plan = get_physical_plan(
        get_valid_records(
            parse_response_records(read_table(spark, sample_dir, "api_responses"))
        )
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "EqualTo(status,200)" in plan


def test_quality_gate_scans_once_with_column_pruning(spark, sample_dir):
    plan = get_physical_plan(
        tally(curate(read_table(spark, sample_dir, "raw_specs")), spec_rules())
    )
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\d+", "", scanned_columns)
        == "make,model,year,type,dry_weight,total_weight"
    )


def test_violation_filter_is_pushed_down_to_stage_scan(spark, empty_dir, folder):
    gate = build_spec_gate(AlertLog(folder))
    staged_df = curate_specs(spark, empty_dir)
    violations_df = gate.offences_against(
        "below_min", staged_df, Run(1, "nightly", "first")
    )
    assert "LessThan(total_weight_kg,45.0)" in get_physical_plan(violations_df)


def test_partial_window_group_limit_reduces_hot_keys_before_shuffle(spark, sample_dir):
    service = RecordedService(read_table(spark, sample_dir, "api_responses"))
    latest_df = newest_deliveries(read_table(spark, sample_dir, "spec_feed"))
    for df in (service.fetch(request_grid(spark, sample_dir)), latest_df):
        assert re.search("WindowGroupLimit .*Partial", get_physical_plan(df))


def test_fetch_shuffles_only_responses_for_requested_cells(spark, sample_dir):
    responses_df = read_table(spark, sample_dir, "api_responses")
    fetched_df = RecordedService(responses_df).fetch(
        responses_df.select("make", "year").limit(5), 1
    )
    assert (
        0 < count_shuffled_rows(spark, fetched_df.collect) < responses_df.count() / 20
    )


@pytest.mark.parametrize(
    "query", [request_grid, reports.limit_sweep, reports.rule_table_report]
)
def test_combinations_are_formed_without_a_cross_join(spark, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(query(spark, sample_dir))
    )


def test_unbounded_tables_are_not_broadcast_regardless_of_file_size(spark, sample_dir):
    for df in (
        reports.grid_coverage(spark, sample_dir),
        reports.failed_requests(spark, sample_dir),
        build_version_history(read_table(spark, sample_dir, "spec_feed")),
    ):
        assert "Broadcast" not in get_physical_plan(df)


def test_only_unsplittable_tables_are_repartitioned(spark, sample_dir, folder):
    single_file_df = read_table(spark, sample_dir, "manufacturers", spread=True)
    assert "Exchange" in get_physical_plan(single_file_df)
    single_file_df.write.parquet((folder / "manufacturers.parquet").path)
    multi_file_df = read_table(spark, folder.path, "manufacturers", spread=True)
    assert "Exchange" not in get_physical_plan(multi_file_df)


def test_tuning_preserves_user_configured_huge_method_limit(spark):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_key, 65_535)
    assert tune_for_wide_rows(default_session).conf.get(config_key) == "8000"
    assert tune_for_wide_rows(configured_session).conf.get(config_key) == "65535"
