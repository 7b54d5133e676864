"""The validation task: any invalid row fails the run before data is loaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from weighbridge.operators.alerts import offences
from weighbridge.operators.gate import first_failed_rule_count, first_failed_rule, tally
from weighbridge.operators.rules import Limits, Rule
from weighbridge.sinks.alert_log import AlertLog
from weighbridge.specs import RECORD_LABEL, WEIGHT_LIMITS, spec_rules


@dataclass(frozen=True)
class Run:
    """Run identifiers included in alerts. They stay the same across restarts."""

    run_id: int
    job_name: str
    run_label: str

    @classmethod
    def starting_now(cls, job_name: str) -> Run:
        now = datetime.now(UTC)
        return cls(
            int(now.timestamp() * 1e6), job_name, f"manual_{now:%Y-%m-%dT%H:%M:%S}"
        )


@dataclass(frozen=True)
class ValidationResult:
    """A quality gate result: the first failed `rule`, if any, and per-rule counts in `tally`."""

    n_rows: int
    rule: str | None
    n_offending: int
    tally: DataFrame


class GateError(RuntimeError):
    """Raised when rows violate a rule, after the alert has been recorded."""

    def __init__(self, result: ValidationResult) -> None:
        super().__init__(
            f"{result.n_offending} of {result.n_rows} rows break {result.rule}."
        )
        self.verdict = result


@dataclass(frozen=True)
class QualityGate:
    """Validates rows against ordered rules and logs alerts. `noun` labels the rows in alerts."""

    rules: Sequence[Rule]
    alert_log: AlertLog
    noun: str = "rows"

    def check(self, df: DataFrame, run: Run) -> ValidationResult:
        """Return the result if all rows pass; else record an alert and raise `GateError`."""
        totals = tally(df, self.rules).withColumns(
            {
                "rule": first_failed_rule(self.rules),
                "n_offending": first_failed_rule_count(self.rules),
            }
        )
        arrow_totals = totals.toArrow()
        (summary,) = arrow_totals.select(["n_rows", "rule", "n_offending"]).to_pylist()
        result = ValidationResult(
            **summary, tally=df.sparkSession.createDataFrame(arrow_totals)
        )
        if result.rule is None:
            return result
        self.alert_log.record(self.offences_against(result.rule, df, run))
        raise GateError(result)

    def offences_against(self, rule_name: str, df: DataFrame, run: Run) -> DataFrame:
        """Return a rule's violations. Predicate pushdown skips Parquet row groups that have none."""
        (rule,) = (rule for rule in self.rules if rule.name == rule_name)
        context = {
            name: lit(value)
            for name, value in {**asdict(run), "rule": rule_name}.items()
        }
        return offences(df.filter(rule.broken).withColumns(context), [rule], self.noun)


def build_spec_gate(alert_log: AlertLog, limits: Limits = WEIGHT_LIMITS) -> QualityGate:
    """Build the quality gate for curated motorcycle records."""
    return QualityGate(spec_rules(limits), alert_log, RECORD_LABEL)
