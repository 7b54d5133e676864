"""Streaming jobs that consume the feed of re-fetched records.

A delivery is a raw record with delivery_id, batch_id, fetched_at and landed_at. The feed may
contain late-arriving deliveries and exact duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    unix_micros,
    when,
    window,
)
from pyspark.sql.types import LongType, StringType, TimestampType

from weighbridge.operators.alerts import SUBJECT_FORMAT
from weighbridge.operators.gate import first_failed_rule_count, first_failed_rule, tally
from weighbridge.operators.joins import shuffle_join, broadcast_join_if_small
from weighbridge.operators.rules import Limits, first_violated_rule, filter_valid_rows
from weighbridge.schema import CURATED_SCHEMA, struct_of, prepend_fields
from weighbridge.specs import (
    RECORD_LABEL,
    WEIGHT_LIMITS,
    curate,
    curate_with_year_text,
    newest_deliveries,
    spec_rules,
    weight_rules,
)
from weighbridge.storage import Folder
from weighbridge.streaming.job import StreamJob, cached
from weighbridge.streaming.tables import AppendTable, UpsertTable

_DELIVERY_SCHEMA = prepend_fields(
    CURATED_SCHEMA,
    delivery_id=LongType(),
    batch_id=LongType(),
    fetched_at=TimestampType(),
    landed_at=TimestampType(),
)


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _deduplicate_deliveries(stream: DataFrame) -> DataFrame:
    """Deduplicate by `delivery_id`, however late a duplicate arrives. State holds only the IDs."""
    return stream.dropDuplicates(["delivery_id"])


class QuarantineLoad(StreamJob):
    """Appends each delivery exactly once: to `accepted`, or to `quarantine` with its `rule`."""

    source = "spec_feed"

    def __init__(self, home: Folder, limits: Limits = WEIGHT_LIMITS) -> None:
        super().__init__(home)
        self.rules = spec_rules(limits)
        self.accepted = AppendTable(home / "accepted", _DELIVERY_SCHEMA)
        self.quarantine = AppendTable(
            home / "quarantine",
            prepend_fields(_DELIVERY_SCHEMA, rule=StringType(), year_text=StringType()),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        deliveries_df = curate_with_year_text(_deduplicate_deliveries(stream))
        return deliveries_df.withColumn("rule", first_violated_rule(self.rules))

    def store(self, rows: DataFrame, epoch_id: int) -> None:
        with cached(rows) as micro_batch_df:
            self.accepted.append(micro_batch_df.filter(col("rule").isNull()), epoch_id)
            self.quarantine.append(
                micro_batch_df.filter(col("rule").isNotNull()), epoch_id
            )


class LatestSpecs(StreamJob):
    """Upserts the latest valid delivery for each make, model and year into `latest`.

    Deliveries are ordered by fetch time, not arrival time, so a late or duplicate row never
    overwrites a newer one.
    """

    source = "spec_feed"

    def __init__(self, home: Folder, limits: Limits = WEIGHT_LIMITS) -> None:
        super().__init__(home)
        self.rules = spec_rules(limits)
        schema = prepend_fields(
            CURATED_SCHEMA, delivery_id=LongType(), fetched_at=TimestampType()
        )
        self.latest = UpsertTable(home / "latest", schema, newest_deliveries)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_rows(curate(stream), self.rules)

    def store(self, rows: DataFrame, epoch_id: int) -> None:
        self.latest.upsert(rows, epoch_id)


class BatchGate(StreamJob):
    """Publishes each delivered batch in full or not at all, with one alert per blocked batch.

    A batch consists of all rows with the same `batch_id` and has no completion marker. Valid rows
    are therefore published immediately and retracted if a later row in the batch violates a rule.
    """

    source = "spec_feed"

    def __init__(
        self, home: Folder, limits: Limits = WEIGHT_LIMITS, job_name: str = "spec_feed"
    ) -> None:
        super().__init__(home)
        self.job_name = job_name
        self.rules = spec_rules(limits)
        self.rule_names = [rule.name for rule in self.rules]
        counts_schema = struct_of(
            batch_id=LongType(), **dict.fromkeys(self.rule_names, LongType())
        )
        alert_fields = dict.fromkeys(["rule", "subject", "body"], StringType())
        self.tallies = UpsertTable(
            home / "tallies",
            prepend_fields(counts_schema, n_rows=LongType()),
            self._add_tallies,
        )
        self.alerts = UpsertTable(
            home / "alerts",
            prepend_fields(counts_schema, **alert_fields),
            self._word_alerts,
        )
        self.published = UpsertTable(
            home / "published", _DELIVERY_SCHEMA, self._withdraw_blocked
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return curate(_deduplicate_deliveries(stream))

    def store(self, rows: DataFrame, epoch_id: int) -> None:
        with cached(rows) as micro_batch_df:
            counts_df = tally(micro_batch_df, self.rules, by=["batch_id"])
            self.tallies.upsert(counts_df, epoch_id)
            self.alerts.upsert(
                counts_df.filter(first_failed_rule(self.rules).isNotNull()), epoch_id
            )
            self.published.upsert(micro_batch_df, epoch_id)

    def outcomes(self) -> DataFrame:
        """Return each batch's outcome and its total, offending and published row counts."""
        counts_df = (
            self.published.read()
            .groupBy("batch_id")
            .agg(count("*").alias("n_published"))
        )
        batches_df = shuffle_join(self.tallies.read(), counts_df, ["batch_id"], "left")
        return batches_df.select(
            "batch_id",
            "n_rows",
            coalesce(first_failed_rule(self.rules), lit("published")).alias("outcome"),
            first_failed_rule_count(self.rules).alias("n_offending"),
            coalesce("n_published", lit(0)).alias("n_published"),
        )

    def _add_tallies(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("batch_id").agg(
            *_sum_columns(["n_rows", *self.rule_names])
        )

    def _word_alerts(self, counts_df: DataFrame) -> DataFrame:
        finding = coalesce(
            *(when(col(rule.name) > 0, rule.finding) for rule in self.rules)
        )
        subject = format_string(
            SUBJECT_FORMAT, lit(self.job_name), "batch_id", lit(RECORD_LABEL), finding
        )
        totals_df = counts_df.groupBy("batch_id").agg(*_sum_columns(self.rule_names))
        return totals_df.withColumns(
            {
                "rule": first_failed_rule(self.rules),
                "subject": subject,
                "body": format_string("%s rows\n", first_failed_rule_count(self.rules)),
            }
        )

    def _withdraw_blocked(self, deliveries_df: DataFrame) -> DataFrame:
        blocked_df = self.alerts.rows_around(deliveries_df.select("batch_id")).select(
            "batch_id"
        )
        return broadcast_join_if_small(
            deliveries_df, blocked_df, ["batch_id"], "left_anti"
        )


class ViolationWindows(StreamJob):
    """Counts deliveries, weight violations and late rows per type and time window in `windows`.

    The sliding windows use `fetched_at` as event time. A row is late if it landed more than
    `allowed_delay` after it was fetched. Late rows still count toward their event-time windows.
    """

    source = "spec_feed"
    _COUNTS = ("n_rows", "n_below", "n_above", "n_late")

    def __init__(
        self,
        home: Folder,
        limits: Limits = WEIGHT_LIMITS,
        length: str = "6 hours",
        slide: str = "1 hour",
        allowed_delay: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(home)
        self.limits = limits
        self.length = length
        self.slide = slide
        self.allowed_delay = allowed_delay
        count_fields = dict.fromkeys(self._COUNTS, LongType())
        schema = struct_of(
            window_start=TimestampType(), type=StringType(), **count_fields
        )
        self.windows = UpsertTable(home / "windows", schema, self._add_counts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        min_rule, max_rule = weight_rules(self.limits.minimum, self.limits.maximum)
        delay_us = unix_micros("landed_at") - unix_micros("fetched_at")
        is_late = delay_us > self.allowed_delay // timedelta(microseconds=1)
        flags = zip(
            self._COUNTS,
            (lit(True), min_rule.broken, max_rule.broken, is_late),
            strict=True,
        )
        count_cols = (flag.cast("long").alias(name) for name, flag in flags)
        return _deduplicate_deliveries(
            curate(stream).select("delivery_id", "fetched_at", "type", *count_cols)
        )

    def store(self, rows: DataFrame, epoch_id: int) -> None:
        with cached(rows) as micro_batch_df:
            window_start = window("fetched_at", self.length, self.slide)["start"]
            self.windows.upsert(
                micro_batch_df.withColumn("window_start", window_start), epoch_id
            )

    def _add_counts(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("window_start", "type").agg(
            *_sum_columns(self._COUNTS)
        )
