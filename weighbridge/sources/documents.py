"""Read and write directories of JSON array files, which are not splittable."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_extract, spark_partition_id

from weighbridge.shipping import ship_package
from weighbridge.storage import BYTES_PER_TASK, Folder, scan_with_split_size
from weighbridge.task_files import create_file


def read_documents(folder: Folder) -> DataFrame:
    """Read `folder` recursively into one row per non-empty file: `file`, `file_id` and `content`.

    `file_id` is the file name without `.json` if numeric, otherwise null. Files are read in
    parallel and packed into partitions by size, which avoids skew from large files and keeps
    many small inputs from producing many small outputs.
    """

    def scan(session: SparkSession) -> DataFrame:
        return session.read.format("binaryFile").load(
            folder.path, recursiveFileLookup=True
        )

    files_df = scan_with_split_size(folder.spark, scan, BYTES_PER_TASK)
    file_id = regexp_extract("path", r"/(-?[0-9]+)\.json\z", 1).try_cast("long")
    return files_df.select(
        col("path").alias("file"),
        file_id.alias("file_id"),
        col("content").cast("string"),
    )


def write_documents(documents: DataFrame, folder: Folder) -> None:
    """Write each `content` value under `folder` as `<file_id>.json`. `file_id` must be unique.

    Each task writes to its own subdirectory so that file listing can also run in parallel.
    """
    ship_package(folder.spark)
    folder.create()
    folder_uri = folder.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                with create_file(f"{folder_uri}/{name}") as file:
                    file.writelines([content.as_buffer(), b"\n"])
            yield batch.select(["name"])

    name_col = format_string("%05d/%d.json", spark_partition_id(), "file_id").alias(
        "name"
    )
    written_df = documents.select(name_col, "content").mapInArrow(
        write_files, "name string"
    )
    written_df.write.format("noop").mode("overwrite").save()
