"""Build alert messages for runs that fail validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from weighbridge.operators.rules import Rule

# Recipients filter on this subject line. Placeholders: job, run, entity name and finding.
SUBJECT_FORMAT = (
    "DAG %s - Run %s - Task check_transformed_values - Dataset contains %s with %s"
)

_BODY_FORMAT = (
    "%s rows\n"
    "Distinct values: %s, from %s to %s. The commonest is %s (%s of the rows).\n"
    "The offences table lists them all under run_id %s."
)


def offences(df: DataFrame, rules: Sequence[Rule], entity_name: str) -> DataFrame:
    """Return one row per input row that violates the rule its run failed on, including duplicates.

    `df` must have the run's `run_id`, `job_name` and `run_label`, and the failed rule's name in
    `rule`. `entity_name` is a plural noun describing the rows. The output columns are run_id, rule,
    subject, measure and evidence.
    """
    details = coalesce(
        *(
            when(
                (col("rule") == rule.name) & rule.broken,
                array(
                    struct(
                        rule.finding.alias("finding"),
                        rule.measure.alias("measure"),
                        rule.evidence.alias("evidence"),
                    )
                ),
            )
            for rule in rules
        )
    )
    subject = format_string(
        SUBJECT_FORMAT, "job_name", "run_label", lit(entity_name), "finding"
    )
    return df.select("run_id", "job_name", "run_label", "rule", inline(details)).select(
        "run_id", "rule", subject.alias("subject"), "measure", "evidence"
    )


def count_distinct_violations(violations: DataFrame) -> DataFrame:
    """Deduplicate the output of `offences`, adding each row's occurrence count as `n_rows`."""
    return violations.groupBy(*violations.columns).agg(count("*").alias("n_rows"))


def build_alerts(violations: DataFrame) -> DataFrame:
    """Build one alert per run from the output of `offences`.

    To stay readable, the body summarizes the violating values, including the extremes, and points
    to the table that lists them in full.
    """
    value = struct("measure", "evidence")
    n_rows = F.sum("n_rows")
    most_frequent = F.min(struct(-col("n_rows"), "measure", "evidence"))["evidence"]
    value_range = F.min(value)["evidence"], F.max(value)["evidence"]
    body_args = (
        n_rows,
        count("*"),
        *value_range,
        most_frequent,
        F.max("n_rows"),
        "run_id",
    )
    grouped = count_distinct_violations(violations).groupBy("run_id", "rule", "subject")
    return grouped.agg(
        n_rows.alias("n_rows"),
        F.min("measure").alias("lowest"),
        F.max("measure").alias("highest"),
        format_string(_BODY_FORMAT, *body_args).alias("body"),
    ).select("run_id", "rule", "n_rows", "lowest", "highest", "subject", "body")
