"""The load task, in two modes: all-or-nothing, or load valid rows and quarantine the rest."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType

from weighbridge.operators.rules import Limits, filter_valid_rows, get_rejected_rows
from weighbridge.plans.check import QualityGate, Run
from weighbridge.schema import CURATED_SCHEMA, TARGET_SCHEMA, prepend_fields
from weighbridge.sinks.bucketed import BucketedTable
from weighbridge.sinks.catalog import CatalogTable
from weighbridge.sinks.target import Target
from weighbridge.sources.stage import Stage
from weighbridge.specs import WEIGHT_LIMITS, curate_with_year_text, spec_rules
from weighbridge.storage import Folder

logger = logging.getLogger(__name__)

QUARANTINE_SCHEMA = prepend_fields(
    CURATED_SCHEMA, broken_rules=StringType(), year_text=StringType()
)


def spec_table(name: str, folder: Folder, /, **metadata_cols: DataType) -> CatalogTable:
    """Define the 43-column target table, sorted by year, with any metadata columns prepended."""
    return CatalogTable(
        name, prepend_fields(TARGET_SCHEMA, **metadata_cols), folder, sort_by=("year",)
    )


def bucketed_spec_table(
    folder: Folder, keys: Sequence[str], /, **metadata_cols: DataType
) -> BucketedTable:
    """Define a table with the `spec_table` schema, bucketed by `keys` for incremental loads."""
    return BucketedTable(
        folder, prepend_fields(TARGET_SCHEMA, **metadata_cols), tuple(keys), ("year",)
    )


def validate_and_load(
    stage: Stage,
    gate: QualityGate,
    target: Target,
    run: Run,
    *,
    allow_empty: bool = False,
) -> int:
    """Validate a completed stage, overwrite the target with it, and return the row count.

    A rule violation raises `GateError` and leaves the target untouched. An empty stage more
    likely means an outage than an empty catalogue, so it is only loaded if `allow_empty` is set.
    """
    table_name = target.ensure()
    staged = stage.read()
    n_rows = gate.check(staged, run).n_rows
    if n_rows or allow_empty:
        target.replace(staged)
    else:
        logger.warning("The stage is empty, so %s keeps its rows.", table_name)
    return n_rows


def load_with_quarantine(
    raw: DataFrame, target: Target, quarantine: Stage, limits: Limits = WEIGHT_LIMITS
) -> None:
    """Overwrite the target with the valid records and the quarantine with the invalid ones.

    A quarantined row keeps all its raw values and lists the rules it violates in `broken_rules`.
    """
    rules = spec_rules(limits)
    curated = curate_with_year_text(raw)
    target.ensure()
    quarantine.write(get_rejected_rows(curated, rules))
    target.replace(filter_valid_rows(curated, rules))
