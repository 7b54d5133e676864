"""Parquet output with rows evenly distributed across files and sorted within each file."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_extract

from weighbridge.operators.joins import MaterializedTable
from weighbridge.operators.places import with_row_numbers, with_row_positions
from weighbridge.storage import Folder, temporary_steps

ROWS_PER_FILE = 2_000_000
SORTED_BYTES_PER_TASK = 256 * 1024**2

_MIN_ROWS_TO_SPLIT = 100
_MIN_ROWS_PER_FILE = 1_000
_ROW_NUMBER_COLUMN = "_layout_number"


def file_count(n_rows: int, cores: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Choose a file count that respects `rows_per_file` and uses all cores, avoiding tiny files."""
    if n_rows < _MIN_ROWS_TO_SPLIT:
        return 1
    return max(
        2, min(cores, n_rows // _MIN_ROWS_PER_FILE), math.ceil(n_rows / rows_per_file)
    )


def write_even_sorted(
    df: DataFrame,
    folder: Folder,
    sort_by: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Overwrite `folder` with evenly sized files, each sorted by `sort_by`, nulls first.

    Rows are materialized, numbered and split into equal ranges, so data skew does not affect the
    files and a retried task assigns each row to the same file. The file count is high enough for
    each file to be sorted in memory.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    with temporary_steps():
        materialized = MaterializedTable.of(df)
        n_sort_tasks = min(
            materialized.n_rows, math.ceil(materialized.n_bytes / SORTED_BYTES_PER_TASK)
        )
        n_files = max(
            file_count(materialized.n_rows, cores, rows_per_file), n_sort_tasks
        )
        file_no = expr(
            f"{_ROW_NUMBER_COLUMN} * {n_files} div {max(materialized.n_rows, 1)}"
        ).cast("int")
        (
            with_row_numbers(with_row_positions(materialized.rows), _ROW_NUMBER_COLUMN)
            .repartitionById(n_files, file_no)
            .drop(_ROW_NUMBER_COLUMN)
            .sortWithinPartitions(*sort_by)
            .write.mode("overwrite")
            .option("maxRecordsPerFile", 0)
            .parquet(folder.path)
        )


def with_positions(df: DataFrame) -> DataFrame:
    """Add zero-based `file_no` and `row_no` columns to a scan of `write_even_sorted` output."""
    return df.select(
        regexp_extract("_metadata.file_name", r"\Apart-([0-9]+)", 1)
        .cast("int")
        .alias("file_no"),
        col("_metadata.row_index").alias("row_no"),
        "*",
    )
