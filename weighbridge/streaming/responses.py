"""Streaming jobs that consume API responses.

A response has a unique response_id, the requested make and year, requested_at, status and body.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_if,
    flatten,
    floor,
    lit,
    sort_array,
    unix_micros,
)
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from weighbridge.operators.joins import shuffle_join
from weighbridge.schema import CURATED_SCHEMA, struct_of, prepend_fields
from weighbridge.sources.grid import CELL_COLUMNS
from weighbridge.sources.responses import (
    failure_reason,
    is_successful_response,
    request_columns,
    parse_response_records,
)
from weighbridge.specs import curate
from weighbridge.storage import Folder, materialize
from weighbridge.streaming.job import StreamJob, cached
from weighbridge.streaming.tables import AppendTable, UpsertTable


class ResponseIngest(StreamJob):
    """Maintains curated records from the latest successful response per requested make and year.

    `answers` tracks the current response for each make and year, and `records` holds only rows from
    those responses. A newer successful response, even an empty one, replaces the existing records;
    a failed or older one leaves them unchanged. Failed responses are logged to `failures`.
    """

    source = "api_responses"

    def __init__(self, home: Folder) -> None:
        super().__init__(home)
        key_fields = {
            "response_id": LongType(),
            "make": StringType(),
            "year": IntegerType(),
        }
        self.failures = AppendTable(
            home / "failures",
            struct_of(
                **key_fields,
                requested_at=TimestampType(),
                status=IntegerType(),
                reason=StringType(),
            ),
        )
        self.answers = UpsertTable(
            home / "answers", struct_of(**key_fields), self._newest_per_cell
        )
        self.records = UpsertTable(
            home / "records",
            prepend_fields(
                CURATED_SCHEMA,
                request_make=StringType(),
                request_year=IntegerType(),
                response_id=LongType(),
                record_no=IntegerType(),
            ),
            self._of_current_answers,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("good", is_successful_response())

    def store(self, rows: DataFrame, epoch_id: int) -> None:
        with cached(rows):
            failed_df = rows.filter(~col("good")).withColumn("reason", failure_reason())
            self.failures.append(failed_df, epoch_id)
            self.answers.upsert(rows.filter("good"), epoch_id)
            records_df = parse_response_records(
                rows.filter("good"), [*request_columns(), "response_id"]
            )
            self.records.upsert(materialize(curate(records_df)), epoch_id)

    @staticmethod
    def _newest_per_cell(responses_df: DataFrame) -> DataFrame:
        return responses_df.groupBy(*CELL_COLUMNS).agg(
            F.max("response_id").alias("response_id")
        )

    def _of_current_answers(self, records_df: DataFrame) -> DataFrame:
        keys_df = records_df.select("request_make", "request_year").toDF(*CELL_COLUMNS)
        return shuffle_join(
            records_df, self.answers.rows_around(keys_df), ["response_id"], "left_semi"
        )


class FailureBursts(StreamJob):
    """Sessionizes failed requests per make into `bursts`, so that an outage is reported once.

    A failure belongs to a burst if it is within `gap` of any failure in that burst. A late-arriving
    failure can therefore merge two stored bursts.
    """

    source = "api_responses"

    def __init__(self, home: Folder, gap: timedelta = timedelta(minutes=10)) -> None:
        super().__init__(home)
        self.gap_us = gap // timedelta(microseconds=1)
        schema = struct_of(
            make=StringType(),
            first_at=TimestampType(),
            last_at=TimestampType(),
            n_failures=LongType(),
            years=ArrayType(IntegerType()),
        )
        self.bursts = UpsertTable(home / "bursts", schema, self._unite)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~is_successful_response()).select(
            "make",
            col("requested_at").alias("first_at"),
            col("requested_at").alias("last_at"),
            lit(1).alias("n_failures"),
            array("year").alias("years"),
        )

    def store(self, rows: DataFrame, epoch_id: int) -> None:
        self.bursts.upsert(rows, epoch_id)

    def _unite(self, bursts_df: DataFrame) -> DataFrame:
        """Merge bursts that overlap or are at most `gap` apart.

        Bursts that start in the same time bucket of length `gap` always merge, so they are
        pre-aggregated. The window then processes one row per bucket, however many requests failed.
        """
        start_us = unix_micros("first_at")
        end_us = unix_micros("last_at")
        buckets_df = _merge_bursts(bursts_df, floor(start_us / self.gap_us))
        window_spec = Window.partitionBy("make").orderBy("first_at")
        prev_max_end_us = F.max(end_us).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = buckets_df.withColumn(
            "after_pause", start_us - prev_max_end_us > self.gap_us
        )
        return _merge_bursts(flagged_df, count_if("after_pause").over(window_spec))


def _merge_bursts(bursts_df: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate to one burst per make and `group_key`, collecting only distinct sets of years."""
    return (
        bursts_df.withColumn("part", group_key)
        .groupBy("make", "part")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_failures").alias("n_failures"),
            sort_array(array_distinct(flatten(collect_set("years")))).alias("years"),
        )
        .drop("part")
    )
