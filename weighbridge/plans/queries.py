"""Batch jobs that run against the tables in a data directory.

Each function takes a SparkSession and the directory. It runs its job from a clean state in its own
scratch folder, replaying `api_responses` instead of calling the API, and returns the job's output.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    json_object_keys,
    json_tuple,
    lit,
    when,
    year,
)
from pyspark.sql.types import LongType, StringType

from weighbridge.operators.alerts import build_alerts, count_distinct_violations
from weighbridge.operators.gate import build_gate_report
from weighbridge.operators.joins import first_per_group, broadcast_join_if_small
from weighbridge.operators.rules import violates_any_rule, range_rules, required_rule
from weighbridge.plans.check import QualityGate, GateError, Run, build_spec_gate
from weighbridge.plans.extract import Extractor, fetch_and_store_responses
from weighbridge.plans.load import (
    QUARANTINE_SCHEMA,
    bucketed_spec_table,
    validate_and_load,
    load_with_quarantine,
    spec_table,
)
from weighbridge.plans.merge import (
    FEED_QUARANTINE_SCHEMA,
    HISTORY_SCHEMA,
    MERGE_COLUMNS,
    merge_feed,
    build_version_history,
)
from weighbridge.plans.open_schema import unpivot_non_null_values, load_open_schema
from weighbridge.plans.refresh import JOB_NAME, Locations, Refresh
from weighbridge.plans.release import release_quarantine
from weighbridge.plans.replay import (
    BLOCKED_CELL_SCHEMA,
    refresh_cells,
    replay_runs,
    get_run_violations,
    validate_runs,
)
from weighbridge.plans.star import StarSchema
from weighbridge.plans.transform import conform_lines, transform_documents
from weighbridge.schema import (
    CURATED_SCHEMA,
    KEY_COLUMNS,
    REQUIRED_COLUMNS,
    TARGET_SCHEMA,
)
from weighbridge.session import case_sensitive_session
from weighbridge.sinks.alert_log import AlertLog
from weighbridge.sinks.catalog import CatalogTable
from weighbridge.sinks.layout import with_positions, write_even_sorted
from weighbridge.sources.documents import read_documents, write_documents
from weighbridge.sources.grid import CELL_COLUMNS, make_year_grid
from weighbridge.sources.records import parse_array_records, parse_line_records
from weighbridge.sources.responses import parse_response_records
from weighbridge.sources.service import RecordedService
from weighbridge.sources.snapshot import RawSnapshot, as_json_lines
from weighbridge.sources.stage import Stage
from weighbridge.sources.tables import read_table
from weighbridge.specs import curate, get_valid_records
from weighbridge.storage import (
    Folder,
    materialize,
    scratch_folder,
    generate_unique_name,
)


def _recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(read_table(spark, data_dir, "api_responses"))


def _restore_documents(data_dir: str, folder: Folder) -> DataFrame:
    """Write the archived `snapshot_files` back to files, and read those files."""
    write_documents(read_table(folder.spark, data_dir, "snapshot_files"), folder)
    return read_documents(folder)


def _read_run_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "refresh_runs"), read_table(
        spark, data_dir, "run_specs"
    )


# Extract


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request grid, with one cell per distinct make and model year."""
    return make_year_grid(read_table(spark, data_dir, "manufacturers"))


def rest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request every grid cell with bounded retries and store the final response for each."""
    service = _recorded_service(spark, data_dir)
    grid_df = request_grid(spark, data_dir)
    return fetch_and_store_responses(service, grid_df, scratch_folder(spark, "answers"))


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all successful responses into raw records, keeping duplicates."""
    return parse_response_records(
        read_table(spark, data_dir, "api_responses", spread=True)
    )


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the grid and store all returned records, untransformed, as the raw snapshot."""
    snapshot = RawSnapshot(scratch_folder(spark, "snapshot"))
    Extractor(
        _recorded_service(spark, data_dir), request_grid(spark, data_dir), snapshot
    ).run()
    return snapshot.read()


def refetch_failed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract, then backfill the snapshot by retrying only the failed grid cells."""
    extractor = Extractor(
        _recorded_service(spark, data_dir),
        request_grid(spark, data_dir),
        RawSnapshot(scratch_folder(spark, "snapshot")),
        trace_requests=True,
    )
    extractor.run()
    extractor.refetch_failed()
    return extractor.traced_records()


# Raw snapshots


def _create_raw_snapshot(spark: SparkSession, data_dir: str) -> RawSnapshot:
    snapshot = RawSnapshot(scratch_folder(spark, "snapshot"))
    snapshot.replace(
        as_json_lines(read_table(spark, data_dir, "raw_specs", spread=True))
    )
    return snapshot


def raw_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records to a JSON Lines snapshot and read them back unchanged."""
    return _create_raw_snapshot(spark, data_dir).read()


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's snapshot JSON line, with its key columns and JSON key count."""
    lines_df = _create_raw_snapshot(spark, data_dir).read_lines()
    return lines_df.select(
        json_tuple("record_json", *KEY_COLUMNS).alias(*KEY_COLUMNS),
        array_size(json_object_keys("record_json")).alias("n_keys"),
        "record_json",
    )


def json_array_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON array files into a single DataFrame of raw records."""
    return parse_array_records(
        _restore_documents(data_dir, scratch_folder(spark, "scan") / "raw")
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform sparse JSON Lines to the raw schema; list unknown keys and quarantine bad lines."""
    lines_df = read_table(spark, data_dir, "snapshot_lines", spread=True)
    return conform_lines(
        lines_df, Stage(scratch_folder(spark, "quarantine"), lines_df.schema)
    )


# Transform


def curate_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse years to integers and weights to kilograms, and stage the records as Parquet."""
    stage = Stage(scratch_folder(spark, "stage"), CURATED_SCHEMA)
    stage.write(curate(read_table(spark, data_dir, "raw_specs", spread=True)))
    return stage.read()


def stage_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the curated records as JSON Lines, for consumers that cannot read Parquet."""
    stage = Stage(scratch_folder(spark, "stage"), CURATED_SCHEMA, "json")
    stage.write(curate(read_table(spark, data_dir, "raw_specs", spread=True)))
    return stage.read()


def stage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sparse `snapshot_lines` as JSON Lines and read the columns used for validation."""
    stage = Stage(scratch_folder(spark, "stage"), CURATED_SCHEMA, "json")
    stage.write(
        curate(
            parse_line_records(
                read_table(spark, data_dir, "snapshot_lines", spread=True)
            )
        )
    )
    return stage.read().select(*KEY_COLUMNS, "type", "dry_weight_kg", "total_weight_kg")


def transform_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate records from JSON array files into a JSON Lines stage and report corrupt files."""
    work_dir = scratch_folder(spark, "transform")
    stage = Stage(work_dir / "stage", CURATED_SCHEMA, "json")
    transform_documents(
        _restore_documents(data_dir, work_dir / "raw"), stage, work_dir / "unreadable"
    )
    return stage.read()


# Data quality checks


def range_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged records and report on every rule, even if the quality gate fails."""
    gate = build_spec_gate(AlertLog(scratch_folder(spark, "alerts")))
    try:
        result = gate.check(curate_specs(spark, data_dir), Run.starting_now(JOB_NAME))
    except GateError as exc:
        result = exc.verdict
    return build_gate_report(result.tally, gate.rules)


def alert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert for each past run that failed a rule, joined to its invalid values."""
    runs_df, snapshots_df = _read_run_history(spark, data_dir)
    violations_df = materialize(
        get_run_violations(validate_runs(runs_df, snapshots_df), snapshots_df)
    )
    messages_df = build_alerts(violations_df).select("run_id", "body")
    joined_df = broadcast_join_if_small(
        count_distinct_violations(violations_df), messages_df, ["run_id"]
    )
    return joined_df.select("run_id", "subject", "body", "evidence", "n_rows")


def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one alert, with all its invalid values, for each past run that failed a rule."""
    runs_df, snapshots_df = _read_run_history(spark, data_dir)
    alert_log = AlertLog(scratch_folder(spark, "alerts"))
    alert_log.record(
        get_run_violations(validate_runs(runs_df, snapshots_df), snapshots_df)
    )
    return alert_log.alerts().withColumnsRenamed(
        {"lowest": "lowest_kg", "highest": "highest_kg"}
    )


# Load


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the target, repeat the idempotent create, and describe the table."""
    target = spec_table(
        generate_unique_name("motorcycles"), scratch_folder(spark, "target")
    )
    target.ensure()
    curated_df = curate(read_table(spark, data_dir, "raw_specs", spread=True))
    target.replace(curated_df.dropna(subset=REQUIRED_COLUMNS))
    target.ensure()
    return target.describe()


def even_sorted_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated records to evenly sized, year-sorted files and return each row's position."""
    folder = scratch_folder(spark, "layout") / "rows"
    write_even_sorted(
        curate(read_table(spark, data_dir, "raw_specs")), folder, ["year"]
    )
    stored_df = with_positions(folder.read_parquet(CURATED_SCHEMA))
    return stored_df.select("file_no", "row_no", *KEY_COLUMNS, "total_weight_kg")


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records and quarantine the rest, so an invalid row does not block the load."""
    work_dir = scratch_folder(spark, "load")
    target = spec_table(generate_unique_name("motorcycles"), work_dir / "target")
    quarantine = Stage(work_dir / "quarantine", QUARANTINE_SCHEMA)
    load_with_quarantine(
        read_table(spark, data_dir, "raw_specs", spread=True), target, quarantine
    )
    output_cols = [*REQUIRED_COLUMNS, "total_weight", "total_weight_kg"]
    loaded_df = target.read().select(
        lit("target").alias("destination"), lit("").alias("broken_rules"), *output_cols
    )
    return loaded_df.union(
        quarantine.read().select(lit("quarantine"), "broken_rules", *output_cols)
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with a quarantine, then repair quarantined weights and release the newly valid rows."""
    work_dir = scratch_folder(spark, "release")
    target = bucketed_spec_table(
        work_dir / "target", KEY_COLUMNS, release_id=StringType()
    )
    quarantine = Stage(work_dir / "quarantine", QUARANTINE_SCHEMA)
    load_with_quarantine(
        read_table(spark, data_dir, "raw_specs", spread=True), target, quarantine
    )
    release_quarantine(quarantine, target)
    status = when(col("release_id").isNull(), "loaded").otherwise("released")
    loaded_df = target.read().select(
        status.alias("standing"), lit("").alias("broken_rules"), *CURATED_SCHEMA.names
    )
    quarantined_df = quarantine.read().select(
        lit("held"), "broken_rules", *CURATED_SCHEMA.names
    )
    return loaded_df.union(quarantined_df)


def open_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON array files with an inferred schema and return the unpivoted non-null values."""
    work_dir = scratch_folder(case_sensitive_session(spark), "open_schema")
    target = load_open_schema(_restore_documents(data_dir, work_dir / "raw"), work_dir)
    return unpivot_non_null_values(target.read())


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid raw records and then the feed as facts with model and engine dimensions."""
    star = StarSchema.under(scratch_folder(spark, "star"))
    star.load(
        get_valid_records(read_table(spark, data_dir, "raw_specs", spread=True)),
        load_no=1,
    )
    feed_df = read_table(spark, data_dir, "spec_feed")
    star.load(
        get_valid_records(first_per_group(feed_df, ["delivery_id"], ["fetched_at"])),
        load_no=2,
    )
    return star.read()


def lineitem_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, validate and load order lines using their own rules; return counts per ship year."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    rules = [
        *range_rules("l_quantity", 1, 50),
        required_rule(["l_partkey", "l_suppkey", "l_shipdate"]),
    ]
    work_dir = scratch_folder(spark, "order_lines")
    stage = Stage(work_dir / "stage", lineitem_df.schema)
    gate = QualityGate(rules, AlertLog(work_dir / "alerts"), noun="order lines")
    target = CatalogTable(
        generate_unique_name("order_lines"), lineitem_df.schema, work_dir / "target"
    )
    stage.write(lineitem_df)
    with suppress(GateError):
        validate_and_load(stage, gate, target, Run.starting_now("order_line_load"))

    ship_year = year("l_shipdate").alias("ship_year")
    staged_df = stage.read().select(ship_year, violates_any_rule(rules).alias("bad"))
    loaded_df = target.read().select(ship_year, lit(True).alias("loaded"))
    return (
        staged_df.unionByName(loaded_df, allowMissingColumns=True)
        .groupBy("ship_year")
        .agg(
            count("bad").alias("n_staged"),
            count_if("bad").alias("n_bad"),
            count("loaded").alias("n_loaded"),
        )
    )


# End-to-end refreshes


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, snapshot, curate, validate and load. The target stays empty if any row is invalid."""
    job = Refresh.of(
        _recorded_service(spark, data_dir),
        request_grid(spark, data_dir),
        Locations.under(scratch_folder(spark, "refresh")),
        generate_unique_name("motorcycles"),
    )
    with suppress(GateError):
        job.run(Run.starting_now(JOB_NAME))
    return job.target.read()


def refresh_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay past runs in order. Only runs that pass validation overwrite the target."""
    work_dir = scratch_folder(spark, "replay")
    target = spec_table(
        generate_unique_name("motorcycles"), work_dir / "target", run_id=LongType()
    )
    replay_runs(
        *_read_run_history(spark, data_dir), target, AlertLog(work_dir / "alerts")
    )
    return target.read()


def cell_gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply past runs per (make, year) cell, keeping the rows from its latest passing run."""
    work_dir = scratch_folder(spark, "cells")
    target = bucketed_spec_table(work_dir / "target", CELL_COLUMNS, run_id=LongType())
    blocked_stage = Stage(work_dir / "blocked", BLOCKED_CELL_SCHEMA)
    refresh_cells(*_read_run_history(spark, data_dir), target, blocked_stage)
    return target.read()


def upsert_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid raw records, then upsert the feed by make, model and year."""
    work_dir = scratch_folder(spark, "merge")
    target = bucketed_spec_table(work_dir / "target", KEY_COLUMNS, **MERGE_COLUMNS)
    valid_df = get_valid_records(read_table(spark, data_dir, "raw_specs", spread=True))
    target.replace(valid_df.withColumn("outcome", lit("kept")))
    quarantine = Stage(work_dir / "quarantine", FEED_QUARANTINE_SCHEMA)
    merge_feed(read_table(spark, data_dir, "spec_feed"), target, quarantine)
    return target.read()


def spec_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every specification version in the feed with its validity period (SCD2)."""
    history = Stage(scratch_folder(spark, "history"), HISTORY_SCHEMA)
    history.write(build_version_history(read_table(spark, data_dir, "spec_feed")))
    return history.read().select(
        *KEY_COLUMNS,
        "version_no",
        "delivery_id",
        "valid_from",
        "valid_to",
        "n_fetches",
        "total_weight_kg",
    )
