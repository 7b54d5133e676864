"""Data quality gate that passes or fails whole loads, evaluating all rules in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from weighbridge.operators.rules import Rule


def tally(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return one row per load with `n_rows` and a violation count column named after each rule.

    Without `by`, the input is treated as a single load and yields one row even if it is empty.
    """
    violation_counts = (count_if(rule.broken).alias(rule.name) for rule in rules)
    return df.groupBy(*by).agg(count("*").alias("n_rows"), *violation_counts)


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first failed rule in a `tally` row, or null if the load passes."""
    return coalesce(*(when(col(rule.name) > 0, rule.name) for rule in rules))


def first_failed_rule_count(rules: Sequence[Rule]) -> Column:
    """Return the first failed rule's violation count in a `tally` row, or 0 if the load passes."""
    return coalesce(*(nullif(col(rule.name), lit(0)) for rule in rules), lit(0))


def build_gate_report(violation_counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Unpivot a single load's `tally` result into one row per rule.

    The output columns are rule_order, rule, n_rows, broken, stops_run and passed.
    """
    rule_structs = (
        struct(
            lit(order).alias("rule_order"),
            lit(rule.name).alias("rule"),
            col(rule.name).alias("n_rows"),
        )
        for order, rule in enumerate(rules, start=1)
    )
    rule_results = violation_counts.select(
        first_failed_rule(rules).alias("stopped_by"), inline(array(*rule_structs))
    )
    return rule_results.select(
        "rule_order",
        "rule",
        "n_rows",
        (col("n_rows") > 0).alias("broken"),
        col("rule").eqNullSafe(col("stopped_by")).alias("stops_run"),
        col("stopped_by").isNull().alias("passed"),
    )
