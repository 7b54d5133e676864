"""Queries that run the streaming jobs over all available data in a data directory's tables.

Each function takes a Spark session and the directory, runs its job in a dedicated scratch folder,
and returns the resulting table contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit

from weighbridge.schema import KEY_COLUMNS
from weighbridge.sources.tables import stream_table
from weighbridge.storage import scratch_folder
from weighbridge.streaming.deliveries import (
    BatchGate,
    LatestSpecs,
    QuarantineLoad,
    ViolationWindows,
)
from weighbridge.streaming.responses import FailureBursts, ResponseIngest


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated records from the latest successful response per requested make and year."""
    job = ResponseIngest(scratch_folder(spark, "ingest"))
    job.catch_up(stream_table(spark, data_dir, job.source, spread=True))
    return job.records.read().drop("request_make", "request_year")


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize failed requests into bursts per make, with a maximum gap of ten minutes."""
    job = FailureBursts(scratch_folder(spark, "bursts"))
    job.catch_up(stream_table(spark, data_dir, job.source))
    return job.bursts.read().withColumn("n_years", array_size("years")).drop("years")


def stream_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated deliveries with their destination table and first violated rule."""
    job = QuarantineLoad(scratch_folder(spark, "quarantine"))
    job.catch_up(stream_table(spark, data_dir, job.source))
    accepted_df = job.accepted.read().withColumn("destination", lit("accepted"))
    quarantined_df = job.quarantine.read().withColumn("destination", lit("quarantine"))
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "delivery_id", "destination", "rule", *KEY_COLUMNS, "total_weight_kg"
    )


def stream_gated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each delivered batch: published in full or blocked by a rule."""
    job = BatchGate(scratch_folder(spark, "batches"))
    job.catch_up(stream_table(spark, data_dir, job.source))
    return job.outcomes()


def stream_latest_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid specification for each make, model and year."""
    job = LatestSpecs(scratch_folder(spark, "latest"))
    job.catch_up(stream_table(spark, data_dir, job.source))
    return job.latest.read()


def stream_violation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, weight violations and late rows per type in six-hour sliding windows."""
    job = ViolationWindows(scratch_folder(spark, "windows"))
    job.catch_up(stream_table(spark, data_dir, job.source))
    return job.windows.read()
