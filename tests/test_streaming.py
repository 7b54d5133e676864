"""Tests that streaming output is independent of batching, input order, failures and restarts."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.support import assert_matches_sql, collect_multiset, count_shuffled_rows
from weighbridge.reports.queries import failed_requests
from weighbridge.schema import struct_of
from weighbridge.sources.tables import stream_table
from weighbridge.streaming import expected_sql, queries
from weighbridge.streaming.deliveries import BatchGate
from weighbridge.streaming.job import StreamJob
from weighbridge.streaming.responses import ResponseIngest
from weighbridge.streaming.tables import UpsertTable

WRITE_METHODS = [(DataFrameWriter, "parquet"), (DataFrameWriter, "save")]
MICRO_BATCH_METHODS = [(job, "store") for job in StreamJob.__subclasses__()]


@contextmanager
def stopped_after(methods):
    """Inject a failure after any of `methods` completes, and expect the stream to fail."""

    def inject_failure(method):
        def wrapper(*args, **kwargs):
            method(*args, **kwargs)
            raise InterruptedError("stopped")

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, name in methods:
            patch.setattr(cls, name, inject_failure(getattr(cls, name)))
        with pytest.raises(StreamingQueryException, match="stopped"):
            yield


@pytest.fixture
def home(folder):
    return folder / "home"


@pytest.fixture
def disturbed(spark, home, tmp_path, awkward_dir, monkeypatch):
    """Return a runner that feeds a query an out-of-order table in three parts.

    The query is interrupted and restarted during the second and third parts.
    """
    monkeypatch.setattr(queries, "scratch_folder", lambda spark, purpose: home)

    def run_with_restarts(query, table):
        source_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
        input_dir = tmp_path / f"{table}.parquet"
        input_dir.mkdir()
        for part, methods in enumerate([[], WRITE_METHODS, MICRO_BATCH_METHODS]):
            rows = source_table.take(list(range(part, source_table.num_rows, 3)))
            pq.write_table(rows, input_dir / f"{part}.parquet")
            if methods:
                with stopped_after(methods):
                    query(spark, str(tmp_path))
            result_df = query(spark, str(tmp_path))
        return result_df

    return run_with_restarts


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (queries.stream_failure_bursts, "api_responses", expected_sql.FAILURE_BURSTS),
        (
            queries.stream_quarantine_load,
            "spec_feed",
            expected_sql.DELIVERY_DESTINATIONS,
        ),
        (queries.stream_latest_specs, "spec_feed", expected_sql.LATEST_VALID_SPECS),
        (queries.stream_violation_windows, "spec_feed", expected_sql.WINDOW_COUNTS),
    ],
    ids=["bursts", "quarantine", "latest", "windows"],
)
def test_restarted_stream_matches_batch_result(
    disturbed, awkward_dir, query, table, sql
):
    assert_matches_sql(disturbed(query, table), sql, awkward_dir)


def test_restarted_ingest_logs_each_failure_once(disturbed, home, awkward_dir):
    records_df = disturbed(queries.stream_ingest_responses, "api_responses")
    assert_matches_sql(records_df, expected_sql.LATEST_RESPONSE_RECORDS, awkward_dir)
    failures_df = ResponseIngest(home).failures.read().drop("requested_at")
    assert collect_multiset(failures_df) == collect_multiset(
        failed_requests(home.spark, awkward_dir).drop("recovered")
    )


def test_restarted_validation_logs_one_alert_per_blocked_batch(
    disturbed, home, awkward_dir
):
    outcomes_df = disturbed(queries.stream_gated_batches, "spec_feed")
    assert_matches_sql(outcomes_df, expected_sql.BATCH_OUTCOMES, awkward_dir)
    blocked = collect_multiset(
        outcomes_df.filter("outcome <> 'published'"), "batch_id", "outcome"
    )
    assert (
        blocked
        and collect_multiset(BatchGate(home).alerts.read(), "batch_id", "rule")
        == blocked
    )


def test_upsert_table_compacts_parts(spark, folder):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    table = UpsertTable(folder, struct_of(id=LongType()), sum_ids)
    assert table.read().isEmpty()
    for epoch in [0, 1, 1, 2, 3, 4, 5]:
        table.upsert(spark.range(epoch, epoch + 1), epoch)
    assert collect_multiset(table.read(), "id") == {15: 1}
    assert table.superseded() == [
        folder / f"part_{part_no}" for part_no in (1, 2, 3, 5)
    ]


def test_superseded_parts_are_cleaned_up_only_by_the_run_that_wrote_them(spark, folder):
    for epochs in (range(1), range(1, 9)):
        table = UpsertTable(
            folder, struct_of(id=LongType()), lambda df: df, retained_epochs=2
        )
        for epoch in epochs:
            table.upsert(spark.range(epoch, epoch + 1), epoch)
    assert sorted(collect_multiset(table.read(), "id").elements()) == list(range(9))
    assert table.superseded() == [
        folder / f"part_{part_no}" for part_no in (1, 4, 6, 7)
    ]


@pytest.mark.parametrize(
    ("job", "query", "sql"),
    [
        (BatchGate, queries.stream_gated_batches, expected_sql.BATCH_OUTCOMES),
        (
            ResponseIngest,
            queries.stream_ingest_responses,
            expected_sql.LATEST_RESPONSE_RECORDS,
        ),
    ],
    ids=["gate", "ingest"],
)
def test_shuffle_size_stays_bounded_across_micro_batches(
    spark, home, tmp_path, sample_dir, monkeypatch, job, query, sql
):
    monkeypatch.setattr(queries, "scratch_folder", lambda spark, purpose: home)
    source_table = pq.read_table(f"{sample_dir}/{job.source}.parquet")
    input_dir = tmp_path / f"{job.source}.parquet"
    input_dir.mkdir()
    stream_df = stream_table(spark, str(tmp_path), job.source)
    batch_size = source_table.num_rows // 17 + 1
    shuffle_counts = []
    for part in range(17):
        pq.write_table(
            source_table.slice(part * batch_size, batch_size),
            input_dir / f"{part}.parquet",
        )
        shuffle_counts.append(
            count_shuffled_rows(spark, lambda: job(home).catch_up(stream_df))
        )
    assert_matches_sql(query(spark, str(tmp_path)), sql, sample_dir)
    # Every second micro-batch compacts parts, which keeps the other micro-batches cheap.
    assert 0 < max(shuffle_counts[10::2]) <= 1.5 * max(shuffle_counts[:6:2])
