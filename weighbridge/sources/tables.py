"""Read tables from a data directory, each a Parquet file or directory named `<table>.parquet`.

Every query starts with these readers, so they also tune the session for wide rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from weighbridge.schema import RAW_SCHEMA, struct_of, prepend_fields
from weighbridge.session import tune_for_wide_rows
from weighbridge.storage import BYTES_PER_TASK, Folder

TABLE_SCHEMAS = {
    "raw_specs": RAW_SCHEMA,
    "run_specs": prepend_fields(RAW_SCHEMA, run_id=LongType()),
    "spec_feed": prepend_fields(
        RAW_SCHEMA,
        delivery_id=LongType(),
        batch_id=LongType(),
        fetched_at=TimestampType(),
        landed_at=TimestampType(),
    ),
    "refresh_runs": struct_of(
        run_id=LongType(),
        job_name=StringType(),
        run_label=StringType(),
        started_at=TimestampType(),
        min_weight_limit=IntegerType(),
        max_weight_limit=IntegerType(),
    ),
    "manufacturers": struct_of(make=StringType()),
    "api_responses": struct_of(
        response_id=LongType(),
        make=StringType(),
        year=IntegerType(),
        requested_at=TimestampType(),
        status=IntegerType(),
        body=StringType(),
    ),
    "snapshot_files": struct_of(
        file_id=LongType(), stored_at=TimestampType(), content=StringType()
    ),
    "snapshot_lines": struct_of(line_id=LongType(), payload=StringType()),
    "range_rules": struct_of(
        rule_id=LongType(),
        column_name=StringType(),
        unit=StringType(),
        type=StringType(),
        min_limit=IntegerType(),
        max_limit=IntegerType(),
    ),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared.

    Set `spread` before expensive per-row work to repartition a single-file table that has too few
    row groups to use the available cores. Any other table is read without a shuffle.
    """
    tune_for_wide_rows(spark)
    table = Folder(spark, data_dir) / f"{name}.parquet"
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    df = reader.parquet(table.path)
    return _repartition_if_unsplittable(df, table) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table as a file stream, in micro-batches of about one task per core."""
    tune_for_wide_rows(spark)
    folder = Folder(spark, data_dir)
    table = folder / f"{name}.parquet"
    # The file stream source requires a directory or glob, so match a single file with a glob.
    source = folder / f"{{{name}.parquet}}" if table.is_file() else table
    df = (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option(
            "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * BYTES_PER_TASK
        )
        .parquet(source.path)
    )
    return _repartition_if_unsplittable(df, table) if spread else df


def _repartition_if_unsplittable(df: DataFrame, table: Folder) -> DataFrame:
    parallelism = table.spark.sparkContext.defaultParallelism
    if table.is_file() and 2 * table.n_row_groups() < parallelism:
        return df.repartition(parallelism, col("_metadata.row_index"))
    return df
