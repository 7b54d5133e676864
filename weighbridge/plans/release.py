"""Reprocess quarantined rows: repair their weights and move newly valid rows to the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from weighbridge.functions.parsing import repair_weight_kg
from weighbridge.operators.rules import Limits, filter_valid_rows, get_rejected_rows
from weighbridge.sinks.bucketed import BucketedTable
from weighbridge.sources.stage import Stage
from weighbridge.specs import PARSED_WEIGHTS, WEIGHT_LIMITS, spec_rules
from weighbridge.storage import generate_unique_name


def with_repaired_weights(curated_df: DataFrame) -> DataFrame:
    """Fill null kilogram values from the raw text where unambiguous. Raw columns are unchanged."""
    return curated_df.withColumns(
        {
            kg_col: coalesce(kg_col, repair_weight_kg(col(raw_col)))
            for raw_col, kg_col in PARSED_WEIGHTS.items()
        }
    )


def release_quarantine(
    quarantine: Stage, target: BucketedTable, limits: Limits = WEIGHT_LIMITS
) -> None:
    """Append repaired rows that pass validation to the target and keep the rest in quarantine.

    The repaired rows are first staged under a new `release_id`, and both tables are then written
    from that copy. The append is idempotent per release, so the next call completes an
    interrupted release without losing or duplicating rows.
    """
    rules = spec_rules(limits)
    pending = Stage(quarantine.folder / "release", quarantine.schema)
    if pending.folder.manifest() is None:
        pending.write(
            with_repaired_weights(quarantine.read()),
            origin=generate_unique_name("release"),
        )
    release_id = pending.folder.manifest()["origin"]
    released_df = filter_valid_rows(pending.read(), rules).withColumn(
        "release_id", lit(release_id)
    )
    target.append(released_df, release_id)
    quarantine.write(get_rejected_rows(pending.read(), rules))
    pending.folder.mark_unfinished()
