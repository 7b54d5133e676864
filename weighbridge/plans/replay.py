"""Replay the refresh over stored snapshots, validating each run against its own limits.

`runs_df` has one row per run: run_id, job_name, run_label, min_weight_limit and max_weight_limit.
`snapshots_df` has raw records with their `run_id`; records from unknown runs are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import IntegerType, LongType, StringType

from weighbridge.operators.alerts import offences
from weighbridge.operators.gate import first_failed_rule_count, first_failed_rule, tally
from weighbridge.operators.joins import broadcast_join_if_small
from weighbridge.schema import struct_of
from weighbridge.sinks.alert_log import AlertLog
from weighbridge.sinks.target import Target
from weighbridge.sources.grid import CELL_COLUMNS
from weighbridge.sources.stage import Stage
from weighbridge.specs import RECORD_LABEL, curate, spec_rules_per_run
from weighbridge.storage import materialize

LOADED = "loaded"

BLOCKED_CELL_SCHEMA = struct_of(
    run_id=LongType(),
    make=StringType(),
    year=IntegerType(),
    rule=StringType(),
    n_offending=LongType(),
)

_LIMIT_COLUMNS = ("min_weight_limit", "max_weight_limit")


def _has_valid_limits() -> Column:
    return col("min_weight_limit") <= col("max_weight_limit")


def _curate_with_run_settings(
    snapshots_df: DataFrame, run_settings_df: DataFrame
) -> DataFrame:
    return broadcast_join_if_small(curate(snapshots_df), run_settings_df, ["run_id"])


def validate_runs(runs_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Return each run with its row count, violation counts and `outcome`, in one snapshot scan.

    The outcome is the first match among bad_limits, empty, a failed rule's name, and loaded.
    """
    rules = spec_rules_per_run()
    curated_df = _curate_with_run_settings(
        snapshots_df, runs_df.select("run_id", *_LIMIT_COLUMNS)
    )
    outcome = (
        when(~_has_valid_limits(), "bad_limits")
        .when(col("n_rows") == 0, "empty")
        .otherwise(coalesce(first_failed_rule(rules), lit(LOADED)))
    )
    return (
        runs_df.join(tally(curated_df, rules, by=["run_id"]), "run_id", "left")
        .fillna(0, ["n_rows", *(rule.name for rule in rules)])
        .withColumn("outcome", outcome)
    )


def get_run_violations(results_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Return the violations (see `offences`) for all runs that failed a rule."""
    rules = spec_rules_per_run()
    failed_runs_df = results_df.filter(
        col("outcome").isin([rule.name for rule in rules])
    ).select(
        "run_id", "job_name", "run_label", *_LIMIT_COLUMNS, col("outcome").alias("rule")
    )
    return offences(
        _curate_with_run_settings(snapshots_df, failed_runs_df), rules, RECORD_LABEL
    )


def replay_runs(
    runs_df: DataFrame, snapshots_df: DataFrame, target: Target, alert_log: AlertLog
) -> None:
    """Overwrite the target with each passing run in `run_id` order, skipping failed runs.

    All snapshots are validated together first. Each load then reads only its own run's rows, so an
    interrupted replay leaves the target in the state produced by a passing run.
    """
    target.ensure()
    results_df = materialize(validate_runs(runs_df, snapshots_df))
    alert_log.record(get_run_violations(results_df, snapshots_df))
    curated_df = curate(snapshots_df)
    passed_runs_df = results_df.filter(col("outcome") == LOADED).select("run_id")
    for (run_id,) in sorted(passed_runs_df.collect()):
        target.replace(curated_df.filter(col("run_id") == run_id))


def refresh_cells(
    runs_df: DataFrame, snapshots_df: DataFrame, target: Target, blocked_stage: Stage
) -> None:
    """Validate and overwrite per (make, year) cell; failed or missing cells keep existing rows.

    `runs_df` may hold one new run or a backlog. Only the latest passing run per cell affects the
    result, so a backlog is merged in a single batch. Only the part of the target that holds passing
    cells is read and rewritten. Failed cells are written to `blocked_stage` with their `run_id`.
    """
    rules = spec_rules_per_run()
    run_cell_keys = ["run_id", *CELL_COLUMNS]
    limits_df = runs_df.filter(_has_valid_limits()).select("run_id", *_LIMIT_COLUMNS)
    results_df = materialize(
        tally(
            _curate_with_run_settings(snapshots_df, limits_df), rules, by=run_cell_keys
        )
        .dropna(subset=CELL_COLUMNS)
        .select(
            *run_cell_keys,
            first_failed_rule(rules).alias("rule"),
            first_failed_rule_count(rules).alias("n_offending"),
        )
    )
    is_valid = col("rule").isNull()
    blocked_stage.write(results_df.filter(~is_valid))

    latest_valid_df = (
        results_df.filter(is_valid)
        .groupBy(*CELL_COLUMNS)
        .agg(F.max("run_id").alias("run_id"))
    )
    incoming_df = broadcast_join_if_small(
        curate(snapshots_df), latest_valid_df, run_cell_keys, "left_semi"
    )
    target.ensure()
    target_subset = target.part_with(latest_valid_df)
    target_subset.replace_groups(incoming_df, latest_valid_df.select(*CELL_COLUMNS))
