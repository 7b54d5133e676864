"""Reports on API responses: failures, make/year grid coverage and mismatched records.

`responses_df` has one row per attempt: response_id, make, year, requested_at, status and body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from weighbridge.functions.json_text import object_entries
from weighbridge.functions.parsing import parse_int
from weighbridge.functions.text import fold_case
from weighbridge.operators.columns import filter_without_pushdown
from weighbridge.operators.joins import shuffle_join, join_skewed
from weighbridge.schema import KEY_COLUMNS
from weighbridge.sources.grid import CELL_COLUMNS
from weighbridge.sources.records import explode_json_arrays
from weighbridge.sources.responses import (
    STATUS_OK,
    failure_reason,
    is_successful_response,
    record_count,
    request_columns,
    parse_response_records,
)
from weighbridge.storage import materialize


def failures(responses_df: DataFrame) -> DataFrame:
    """Return each failed response with its `reason` and whether a later attempt `recovered`."""
    flagged_df = materialize(
        responses_df.select(
            "response_id",
            *CELL_COLUMNS,
            "status",
            is_successful_response().alias("good"),
        )
    )
    successful_df = flagged_df.filter("good")
    failed_df = flagged_df.filter(~col("good"))
    latest_success_df = successful_df.groupBy(*CELL_COLUMNS).agg(
        F.max("response_id").alias("last_good")
    )
    recovered = coalesce(col("last_good") > col("response_id"), lit(False))
    return join_skewed(failed_df, latest_success_df, CELL_COLUMNS, "left").select(
        "response_id",
        *CELL_COLUMNS,
        "status",
        failure_reason().alias("reason"),
        recovered.alias("recovered"),
    )


def filter_non_empty_responses(responses_df: DataFrame) -> DataFrame:
    """Return successful, non-empty responses, with `n_records` in place of the body."""
    counts_df = responses_df.select(
        "response_id", *CELL_COLUMNS, record_count().alias("n_records")
    )
    return filter_without_pushdown(counts_df, col("n_records") > 0)


def explode_response_fields(responses_df: DataFrame) -> DataFrame:
    """Explode each record into one row per key, declared or not, with its value as a string."""
    records_df = explode_json_arrays(
        responses_df.filter(col("status") == STATUS_OK), "body", ["response_id"]
    )
    entries = inline(object_entries(col("record_json"))).alias(
        "field_name", "value_text"
    )
    return records_df.select("response_id", "record_no", entries)


def compute_cell_coverage(grid_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the coverage status of each grid cell.

    A cell is `filled` or `empty` according to its latest successful response, `failed` if no
    request succeeded, and `unasked` if it was never requested.
    """
    n_records = col("n_records")
    latest_success = max_by(
        struct(n_records, col("requested_at").alias("answered_at")),
        when(n_records.isNotNull(), col("response_id")),
    )
    cell_stats_df = (
        responses_df.withColumn("n_records", record_count())
        .groupBy(*CELL_COLUMNS)
        .agg(count("*").alias("n_responses"), latest_success.alias("newest"))
    )
    coverage = (
        when(col("n_responses").isNull(), "unasked")
        .when(col("newest").isNull(), "failed")
        .when(col("newest.n_records") == 0, "empty")
        .otherwise("filled")
    )
    return shuffle_join(grid_df, cell_stats_df, CELL_COLUMNS, "left").select(
        *CELL_COLUMNS,
        coverage.alias("coverage"),
        coalesce("n_responses", lit(0)).alias("n_responses"),
        "newest.*",
    )


def find_mismatched_records(responses_df: DataFrame) -> DataFrame:
    """Find records whose make or year differs from the request; these cause snapshot duplicates.

    Makes are trimmed and compared case-insensitively. A missing make or year counts as a mismatch.
    """
    records_df = parse_response_records(
        responses_df, ["response_id", *request_columns()], KEY_COLUMNS
    )
    same_make = fold_case(col("make")).eqNullSafe(fold_case(col("request_make")))
    same_year = col("year").eqNullSafe(col("request_year"))
    return (
        records_df.withColumn("year", parse_int(col("year")))
        .select(
            "response_id",
            "record_no",
            "request_make",
            "request_year",
            *KEY_COLUMNS,
            (~same_make).alias("make_differs"),
            (~same_year).alias("year_differs"),
        )
        .filter(col("make_differs") | col("year_differs"))
    )
