"""An append-only log of alerts and the rule violations that triggered them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, LongType, StringType

from weighbridge.operators.alerts import build_alerts
from weighbridge.operators.columns import conform_to_schema
from weighbridge.operators.joins import broadcast_join_if_small
from weighbridge.schema import struct_of, prepend_fields
from weighbridge.storage import Folder, generate_unique_name

_VIOLATION_SCHEMA = struct_of(
    run_id=LongType(),
    rule=StringType(),
    subject=StringType(),
    measure=DoubleType(),
    evidence=StringType(),
)
_ALERT_SCHEMA = struct_of(
    entry=StringType(),
    run_id=LongType(),
    rule=StringType(),
    n_rows=LongType(),
    lowest=DoubleType(),
    highest=DoubleType(),
    subject=StringType(),
    body=StringType(),
)


@dataclass(frozen=True)
class AlertLog:
    """Stores one alert per rejected run in `<folder>/alerts` and violations in `<folder>/offences`.

    Violations are written first, under a new `entry`, and become visible only once an alert
    references it. This makes writes idempotent: an interrupted or retried run ends up with one
    alert and one copy of its violations.
    """

    folder: Folder

    def record(self, violations_df: DataFrame) -> None:
        """Write the violations and append an alert for each run that does not have one yet."""
        violations_df = conform_to_schema(violations_df, _VIOLATION_SCHEMA)
        if (self.folder / "alerts").exists():
            alerted_runs_df = self._alerts().select("run_id")
            violations_df = broadcast_join_if_small(
                violations_df, alerted_runs_df, ["run_id"], "left_anti"
            )
        entry_id = generate_unique_name("check")
        entry_folder = self.folder / "offences" / f"entry={entry_id}"
        violations_df.write.parquet(entry_folder.path)
        alerts_df = build_alerts(entry_folder.read_parquet(_VIOLATION_SCHEMA))
        alerts_df.withColumn("entry", lit(entry_id)).write.mode("append").parquet(
            (self.folder / "alerts").path
        )

    def alerts(self) -> DataFrame:
        """Return the run_id, rule, n_rows, lowest, highest, subject and body of each alert."""
        return self._alerts().drop("entry")

    def offences(self) -> DataFrame:
        """Return the run_id, rule, measure and evidence of each violation linked to an alert."""
        schema = prepend_fields(_VIOLATION_SCHEMA, entry=StringType())
        violations_df = (self.folder / "offences").read_parquet(schema)
        entries_df = self._alerts().select("entry", "run_id")
        return broadcast_join_if_small(
            violations_df, entries_df, entries_df.columns, "left_semi"
        ).drop("entry", "subject")

    def _alerts(self) -> DataFrame:
        return (self.folder / "alerts").read_parquet(_ALERT_SCHEMA)
