"""End-to-end refresh: grid -> API -> raw snapshot -> curated stage -> quality gate -> target."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from weighbridge.operators.rules import Limits
from weighbridge.plans.check import QualityGate, Run, build_spec_gate
from weighbridge.plans.extract import Extractor
from weighbridge.plans.load import validate_and_load, spec_table
from weighbridge.plans.transform import transform_documents
from weighbridge.schema import CURATED_SCHEMA, REQUIRED_COLUMNS, TARGET_SCHEMA
from weighbridge.session import tune_for_wide_rows
from weighbridge.sinks.alert_log import AlertLog
from weighbridge.sinks.jdbc import JdbcTable, Warehouse
from weighbridge.sinks.target import Target
from weighbridge.sources.documents import read_documents
from weighbridge.sources.service import Service
from weighbridge.sources.snapshot import RawSnapshot
from weighbridge.sources.stage import Stage
from weighbridge.specs import WEIGHT_LIMITS, curate
from weighbridge.storage import Folder

JOB_NAME = "spec_refresh"


@dataclass(frozen=True)
class Locations:
    """Storage locations for a refresh. Paths must not overlap, so that writes stay isolated."""

    snapshot: Folder
    stage: Folder
    alerts: Folder
    target: Folder

    def __post_init__(self) -> None:
        paths = (getattr(self, field.name).qualified_path() for field in fields(self))
        for inner, outer in permutations(paths, 2):
            if f"{inner}/".startswith(f"{outer.rstrip('/')}/"):
                raise ValueError(f"The locations {inner} and {outer} overlap.")

    @classmethod
    def under(cls, base_dir: Folder) -> Locations:
        return cls(*(base_dir / field.name for field in fields(cls)))


def get_refresh_target(
    locations: Locations,
    name: str,
    warehouse: Warehouse | None = None,
    table_options: str | None = None,
) -> Target:
    """Return a JDBC table in `warehouse`, or a catalog table with evenly sized, year-sorted files.

    `table_options` is appended after the column list in the warehouse's CREATE TABLE statement.
    """
    spark = tune_for_wide_rows(locations.target.spark)
    if warehouse is None:
        return replace(spec_table(name, locations.target), even=True)
    return JdbcTable(
        spark, warehouse, name, TARGET_SCHEMA, table_options, split_by=REQUIRED_COLUMNS
    )


def refresh_from_files(
    source_dir: Folder,
    locations: Locations,
    target_name: str,
    run_context: Run,
    limits: Limits = WEIGHT_LIMITS,
    warehouse: Warehouse | None = None,
    table_options: str | None = None,
    *,
    allow_empty: bool = False,
) -> int:
    """Refresh from existing JSON array files instead of the API and return the loaded row count.

    Source files are not modified. Unreadable files are skipped and listed under `unreadable` in
    the stage folder. If any row fails validation, one alert is recorded, the target is left
    unchanged, and `GateError` is raised.
    """
    locations = replace(locations, snapshot=source_dir)
    target = get_refresh_target(locations, target_name, warehouse, table_options)
    stage = Stage(locations.stage, CURATED_SCHEMA)
    transform_documents(
        read_documents(source_dir), stage, locations.stage / "unreadable"
    )
    gate = build_spec_gate(AlertLog(locations.alerts), limits)
    return validate_and_load(stage, gate, target, run_context, allow_empty=allow_empty)


@dataclass(frozen=True)
class Refresh:
    """A refresh job that can be interrupted at any point and resumed with the same settings.

    The snapshot and the stage each have a manifest that is written last, and the target is updated
    atomically. A restart therefore skips completed steps and reruns incomplete ones.
    """

    extract: Extractor
    stage: Stage
    gate: QualityGate
    target: Target

    @classmethod
    def of(
        cls,
        service: Service,
        grid_df: DataFrame,
        locations: Locations,
        target_name: str,
        limits: Limits = WEIGHT_LIMITS,
        warehouse: Warehouse | None = None,
        table_options: str | None = None,
    ) -> Refresh:
        """Build a job that fetches `grid_df` from `service` into the `get_refresh_target` table."""
        return cls(
            Extractor(service, grid_df, RawSnapshot(locations.snapshot)),
            Stage(locations.stage, CURATED_SCHEMA),
            build_spec_gate(AlertLog(locations.alerts), limits),
            get_refresh_target(locations, target_name, warehouse, table_options),
        )

    def run(
        self,
        run_context: Run,
        *,
        fetch_again: bool = False,
        refetch_failed: bool = False,
        allow_empty: bool = False,
    ) -> int:
        """Refresh the target and return the number of rows loaded.

        A completed snapshot of the same grid is reused unless `fetch_again` is set. With
        `refetch_failed`, its missing grid cells are retried. If any row fails validation, one
        alert is recorded, the target is left unchanged, and `GateError` is raised.
        """
        if fetch_again:
            self.extract.run()
        else:
            self.extract.run_unless_stored()
        if refetch_failed:
            self.extract.refetch_failed()
        snapshot = self.extract.snapshot
        if not self.stage.holds(snapshot.version):
            self.stage.write(curate(snapshot.read()), origin=snapshot.version)
        return validate_and_load(
            self.stage, self.gate, self.target, run_context, allow_empty=allow_empty
        )

    def reconcile(self) -> DataFrame:
        """Return snapshot, stage and target row counts and total target weight per make and year.

        Matching counts indicate that no records were lost or duplicated between layers.
        """
        layer_dfs = {
            "snapshot": curate(self.extract.snapshot.read()),
            "stage": self.stage.read(),
            "target": self.target.read(),
        }
        labelled_dfs = (
            df.select("make", "year", "total_weight_kg", lit(name).alias("store"))
            for name, df in layer_dfs.items()
        )
        layer = col("store")
        return (
            reduce(DataFrame.unionByName, labelled_dfs)
            .groupBy("make", "year")
            .agg(
                *(count_if(layer == name).alias(f"n_{name}") for name in layer_dfs),
                F.sum(when(layer == "target", col("total_weight_kg"))).alias(
                    "target_kg"
                ),
            )
        )
