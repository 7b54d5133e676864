"""Refresh the motorcycle catalogue, run a streaming job, or query stored tables."""

from __future__ import annotations

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from weighbridge.learning import queries as learning_queries
from weighbridge.operators.rules import Limits
from weighbridge.plans import queries as plan_queries
from weighbridge.plans.check import GateError, Run
from weighbridge.plans.refresh import JOB_NAME, Locations, Refresh, refresh_from_files
from weighbridge.reports import queries as report_queries
from weighbridge.sinks.alert_log import AlertLog
from weighbridge.sinks.jdbc import Warehouse
from weighbridge.sources.grid import DEFAULT_MAKES, MODEL_YEARS, make_year_grid
from weighbridge.sources.http_service import HttpService
from weighbridge.sources.service import RecordedService, Service
from weighbridge.sources.tables import stream_table
from weighbridge.specs import WEIGHT_LIMITS
from weighbridge.storage import Folder
from weighbridge.streaming import deliveries, responses
from weighbridge.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]

API_KEY_ENV_VAR = "WEIGHBRIDGE_API_KEY"
EXIT_QUALITY_GATE_FAILED = 3

STREAM_JOBS = {
    "ingest_responses": responses.ResponseIngest,
    "failure_bursts": responses.FailureBursts,
    "quarantine_load": deliveries.QuarantineLoad,
    "gated_batches": deliveries.BatchGate,
    "latest_specs": deliveries.LatestSpecs,
    "violation_windows": deliveries.ViolationWindows,
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules, keyed by name."""
    return {
        name: function
        for module in (plan_queries, report_queries, learning_queries, stream_queries)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = ArgumentParser(prog="weighbridge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_refresh_arguments(
        subparsers.add_parser("refresh", help="extract, curate, check and load")
    )
    _add_stream_arguments(
        subparsers.add_parser("stream", help="start or resume a streaming job")
    )
    _add_query_arguments(
        subparsers.add_parser("query", help="run a query on a folder of Parquet tables")
    )
    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    options = parser.parse_args(argv)
    return options.command(options)


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("weighbridge").config(
        "spark.ui.enabled", False
    )
    return builder.getOrCreate()


def _add_refresh_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(command=_refresh)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help=f"the service's address; its key is in {API_KEY_ENV_VAR}"
    )
    source_group.add_argument(
        "--recorded", metavar="PATH", help="a Parquet table of answers to replay"
    )
    source_group.add_argument(
        "--files", metavar="PATH", help="JSON array files to take as the snapshot"
    )
    makes_group = parser.add_mutually_exclusive_group()
    makes_group.add_argument("--makes", nargs="+", default=DEFAULT_MAKES)
    makes_group.add_argument(
        "--makes-table", metavar="PATH", help="a Parquet table with a column `make`"
    )
    parser.add_argument("--years", nargs="+", type=int, default=MODEL_YEARS)
    parser.add_argument(
        "--home", required=True, help="the folder for snapshot, stage and alerts"
    )
    parser.add_argument(
        "--table", default="motorcycles", help="the target table's name"
    )
    parser.add_argument(
        "--table-options", metavar="SQL", help="ends a warehouse's CREATE TABLE"
    )
    parser.add_argument(
        "--min-weight", type=_number, default=WEIGHT_LIMITS.minimum, metavar="KG"
    )
    parser.add_argument(
        "--max-weight", type=_number, default=WEIGHT_LIMITS.maximum, metavar="KG"
    )
    parser.add_argument("--concurrency", type=int, default=HttpService.concurrency)
    parser.add_argument(
        "--run-id", type=int, help="a retry with the same id alerts only once"
    )
    parser.add_argument(
        "--fetch-again", action="store_true", help="do not reuse the snapshot"
    )
    parser.add_argument(
        "--refetch-failed", action="store_true", help="ask failed cells again"
    )
    parser.add_argument(
        "--allow-empty", action="store_true", help="let no rows empty the target"
    )


def _number(text: str) -> float:
    """Parse a number, returning whole numbers as int so alerts show "45 kg", not "45.0 kg"."""
    number = float(text)
    return int(number) if number.is_integer() else number


def _create_service(spark: SparkSession, options: Namespace) -> Service:
    if options.recorded:
        return RecordedService(
            spark.read.parquet(options.recorded), address=options.recorded
        )
    if API_KEY_ENV_VAR not in os.environ:
        sys.exit(f"Set {API_KEY_ENV_VAR} to the service's key.")
    return HttpService(
        options.url, os.environ[API_KEY_ENV_VAR], concurrency=options.concurrency
    )


def _load_makes(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.makes_table:
        return spark.read.parquet(options.makes_table)
    return spark.range(1).select(explode(lit(list(options.makes))).alias("make"))


def _refresh(options: Namespace) -> int:
    try:
        limits = Limits(options.min_weight, options.max_weight)
    except ValueError as error:
        sys.exit(str(error))
    locations = Locations.under(Folder(_get_spark_session(), options.home))
    run = Run.starting_now(JOB_NAME)
    if options.run_id is not None:
        run = replace(run, run_id=options.run_id)
    try:
        n_rows = _run_refresh(options, locations, run, limits)
    except GateError:
        alert = (
            AlertLog(locations.alerts)
            .alerts()
            .filter(col("run_id") == run.run_id)
            .first()
        )
        print(alert.subject, alert.body, sep="\n", file=sys.stderr)
        return EXIT_QUALITY_GATE_FAILED
    print(f"Loaded {n_rows} rows into {options.table}.")
    return 0


def _run_refresh(
    options: Namespace, locations: Locations, run: Run, limits: Limits
) -> int:
    spark = _get_spark_session()
    allow_empty = options.allow_empty
    settings = limits, Warehouse.from_environment(), options.table_options
    if options.files:
        input_folder = Folder(spark, options.files)
        return refresh_from_files(
            input_folder,
            locations,
            options.table,
            run,
            *settings,
            allow_empty=allow_empty,
        )
    grid_df = make_year_grid(_load_makes(spark, options), options.years)
    return Refresh.of(
        _create_service(spark, options), grid_df, locations, options.table, *settings
    ).run(
        run,
        fetch_again=options.fetch_again,
        refetch_failed=options.refetch_failed,
        allow_empty=allow_empty,
    )


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(command=_stream)
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument(
        "data_dir", metavar="FOLDER", help="holds the table whose files arrive"
    )
    parser.add_argument(
        "--home", required=True, help="the folder for checkpoint and output"
    )
    parser.add_argument(
        "--every", help='keep running, such as every "1 minute"; default: catch up'
    )


def _stream(options: Namespace) -> int:
    spark = _get_spark_session()
    job = STREAM_JOBS[options.job](Folder(spark, options.home))
    stream_df = stream_table(spark, options.data_dir, job.source)
    if options.every:
        job.start(stream_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream_df)
    return 0


def _add_query_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(command=_query)
    parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    parser.add_argument("data_dir", metavar="FOLDER")
    parser.add_argument(
        "--output", help="write the result to this new folder; default: show it"
    )


def _query(options: Namespace) -> int:
    result_df = discover_queries()[options.name](_get_spark_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return 0


def _list(options: Namespace) -> int:
    for name, query in discover_queries().items():
        print(f"{name:<26}{inspect.getdoc(query).splitlines()[0]}")
    return 0
