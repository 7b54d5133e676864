"""Data quality rules as column expressions, and helpers that apply them in order to a DataFrame."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    when,
)

from weighbridge.functions.parsing import is_malformed
from weighbridge.operators.columns import filter_without_pushdown


@dataclass(frozen=True)
class Limits:
    """An inclusive range of allowed values."""

    minimum: float
    maximum: float

    def __post_init__(self) -> None:
        if not self.minimum <= self.maximum:
            raise ValueError(
                f"The minimum {self.minimum} exceeds the maximum {self.maximum}."
            )

    def contain(self, value: Column) -> Column:
        return value.between(self.minimum, self.maximum)


@dataclass(frozen=True, eq=False)
class Rule:
    """A row-level data quality rule.

    Attributes:
        name: Identifies the rule in reports, and names the column that counts its violations.
        broken: True if the row violates the rule, otherwise false; never null.
        finding: The description of the violation used in alerts, such as "weight < 45 kg".
        evidence: The offending value as a string.
        measure: The offending value as a number. Null unless the rule is a range check.
    """

    name: str
    broken: Column
    finding: Column
    evidence: Column
    measure: Column


def range_rules(
    column: str,
    minimum: float | Column,
    maximum: float | Column,
    *,
    label: str | None = None,
    unit: str | None = None,
) -> list[Rule]:
    """Build the `below_min` and `above_max` rules.

    Nulls and boundary values pass; NaN violates `above_max`. Pass a column for a per-row limit.
    """
    value = col(column)
    evidence = value.cast("string")
    measure = value.cast("double")

    def build_rule(
        name: str, condition: Column, symbol: str, limit: float | Column
    ) -> Rule:
        finding = concat_ws(
            " ", lit(f"{label or column} {symbol}"), lit(limit), lit(unit)
        )
        null_safe_condition = value.isNotNull() & lit(limit).isNotNull() & condition
        return Rule(name, null_safe_condition, finding, evidence, measure)

    return [
        build_rule("below_min", value < minimum, "<", minimum),
        build_rule("above_max", value > maximum, ">", maximum),
    ]


def required_rule(columns: Sequence[str], name: str = "missing_required") -> Rule:
    """Build a not-null rule whose evidence lists the null columns. Empty strings pass."""
    checks = [(col(column).isNull(), lit(column)) for column in columns]
    return _build_composite_rule(name, checks, ",")


def parseable_rule(raw_to_parsed: Mapping[str, str], name: str) -> Rule:
    """Build a rule that requires each non-empty raw string to have a non-null parsed value."""
    checks = [
        (
            is_malformed(col(raw_col), col(parsed_col)),
            concat(lit(f"{raw_col}="), raw_col),
        )
        for raw_col, parsed_col in raw_to_parsed.items()
    ]
    return _build_composite_rule(name, checks, " and ")


def _build_composite_rule(
    name: str, checks: Sequence[tuple[Column, Column]], separator: str
) -> Rule:
    return Rule(
        name,
        broken=reduce(operator.or_, (failed for failed, _ in checks)),
        finding=lit(name),
        evidence=concat_ws(
            separator, *(when(failed, evidence) for failed, evidence in checks)
        ),
        measure=lit(None).cast("double"),
    )


def _violated_rule_names(rules: Sequence[Rule]) -> list[Column]:
    return [when(rule.broken, rule.name) for rule in rules]


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return whether the row violates at least one rule. Never null."""
    return reduce(operator.or_, (rule.broken for rule in rules))


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that the row violates, or null."""
    return coalesce(*_violated_rule_names(rules))


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return filter_without_pushdown(df, ~violates_any_rule(rules))


def explode_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, with the rule's name in `rule`."""
    rule_names = when(violates_any_rule(rules), array(*_violated_rule_names(rules)))
    return df.withColumn("rule", explode(rule_names)).filter(col("rule").isNotNull())


def get_rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each invalid row once, with all the rules it violates listed in `broken_rules`."""
    reasons = concat_ws(",", *_violated_rule_names(rules))
    return filter_without_pushdown(df, violates_any_rule(rules)).withColumn(
        "broken_rules", reasons
    )
