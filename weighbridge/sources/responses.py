"""Classify service responses and parse records from the successful ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from weighbridge.functions.json_text import count_objects, is_json_array
from weighbridge.schema import RAW_COLUMNS
from weighbridge.sources.records import decode_json_arrays

STATUS_OK = 200


def is_successful_response() -> Column:
    """Check that `status` is 200 and `body` is one valid JSON array, possibly empty. Never null."""
    return col("status").eqNullSafe(STATUS_OK) & is_json_array(col("body"))


def failure_reason() -> Column:
    """Classify a failed response as no_answer, bad_status or bad_body."""
    status = col("status")
    return (
        when(status.isNull(), "no_answer")
        .when(status != STATUS_OK, "bad_status")
        .otherwise("bad_body")
    )


def record_count() -> Column:
    """Return the number of records in a successful response, or null for a failed one."""
    return when(col("status") == STATUS_OK, count_objects(col("body"))).cast("long")


def request_columns() -> list[Column]:
    """Alias the requested make and year to avoid name collisions with the record's columns."""
    return [col("make").alias("request_make"), col("year").alias("request_year")]


def parse_response_records(
    responses: DataFrame,
    keep: Sequence[str | Column] = ("response_id",),
    keys: Sequence[str] = RAW_COLUMNS,
) -> DataFrame:
    """Flatten successful responses to records: `keep`, `record_no` and a string column per key."""
    return decode_json_arrays(
        responses.filter(col("status") == STATUS_OK), "body", keep, keys
    )
