"""Utilities for the cluster's shared file system: commit manifests and scratch space.

Paths are standard Hadoop URIs, so the same code runs on local disk, HDFS and object stores.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from weighbridge.session import clone_session

BYTES_PER_TASK = 128 * 1024**2

# Records are about 30x larger in memory than in Parquet. A sort run is sized so that one task can
# sort it without spilling, which is about 250 MB in memory.
ROWS_PER_RUN = 200_000
STORED_BYTES_PER_RUN = 8 * 1024**2

_OPEN_COST_BYTES = 16 * 1024
_MANIFEST = "_manifest.json"

_FOLDER_BY_STEP: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_TEMPORARY_STEPS: ContextVar[list[DataFrame]] = ContextVar("temporary_steps")


@dataclass(frozen=True)
class Folder:
    """A path accessible to all executors. Use `folder / "name"` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, such as `file:/data/stage`."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the percent-encoded `qualified_path`, as expected by `task_files`."""
        return quote(self.qualified_path(), safe=":/@")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        file_system, path = self._resolve()
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def n_row_groups(self) -> int:
        """Count the row groups in this Parquet file. Each row group is read by a single task."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        file_system, path = self._resolve()
        input_file = parquet.util.HadoopInputFile.fromPath(path, file_system.getConf())
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRowGroups().size()

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to this path, overwriting any existing file."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, True)) as stream:
            stream.write(content)

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read the Parquet table at this path, or return an empty DataFrame if it is missing."""
        if self.exists():
            return self.spark.read.schema(schema).parquet(self.path)
        return create_empty_df(self.spark, schema)

    def manifest(self) -> dict[str, Any] | None:
        """Return the metadata from `mark_finished`, or None if the last write is uncommitted."""
        file_system, path = (self / _MANIFEST)._resolve()
        if not file_system.exists(path):
            return None
        with closing(file_system.open(path)) as stream:
            content = stream.readAllBytes()
        try:
            return json.loads(content)
        except json.JSONDecodeError:
            return None

    def mark_finished(self, **metadata: Any) -> None:
        """Commit the folder by writing its manifest. Call after the last data file is written."""
        (self / _MANIFEST).write_bytes(json.dumps(metadata).encode())

    def mark_unfinished(self) -> None:
        """Invalidate the manifest. Call before modifying any data file."""
        if self.manifest() is not None:
            (self / _MANIFEST).write_bytes(b"null")


class ManagedFolders:
    """Tracks the folders it creates and deletes only those."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def create(self, folder: Folder) -> None:
        if not folder.exists():
            folder.create()
            self._paths.add(folder.path)

    def remove(self, folder: Folder) -> None:
        if folder.path in self._paths:
            self._paths.remove(folder.path)
            file_system, path = folder._resolve()
            file_system.delete(path, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(lit(None).cast(schema).alias("row")).select("row.*")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def generate_unique_name(prefix: str) -> str:
    """Generate a folder or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder under `spark.checkpoint.dir`, removed again when the application ends.

    Only a session that runs in one process may leave that setting out.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    folder = Folder(spark, root or tempfile.gettempdir()) / generate_unique_name(
        purpose
    )
    folder.create()
    file_system, path = folder._resolve()
    file_system.deleteOnExit(path)
    return folder


def scan_with_split_size(
    spark: SparkSession,
    scan: Callable[[SparkSession], DataFrame],
    task_bytes: int,
    *,
    pack_files: bool = True,
) -> DataFrame:
    """Build the file scan `scan` with evenly sized partitions of at most about `task_bytes`.

    Split sizes come from the session that creates the scan, so it is built in a cloned session.
    The union rebinds the result to `spark`. If `pack_files` is False, files never share a task.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": (
            _OPEN_COST_BYTES if pack_files else task_bytes
        ),
    }
    df = scan(clone_session(spark, settings))
    return create_empty_df(spark, df.schema).limit(0).union(df)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage once and read it back as a materialized DataFrame (a "step").

    This truncates the lineage, survives executor loss and gives the planner accurate size stats.
    """
    if df in _FOLDER_BY_STEP:
        return df
    spark = df.sparkSession
    folder = scratch_folder(spark, "step")
    df.write.parquet((folder / "rows").path)
    return _mark_materialized(
        spark.read.schema(df.schema).parquet((folder / "rows").path), folder
    )


def materialize_for_sort(df: DataFrame) -> DataFrame:
    """Materialize `df` and read it back in partitions small enough to sort in memory.

    Repetitive rows compress very well in Parquet, so a byte limit alone does not bound partition
    size. Each partition reads from a single file, which caps it at `ROWS_PER_RUN` rows.
    """
    spark, schema = df.sparkSession, df.schema
    folder = scratch_folder(spark, "step")
    path = (folder / "rows").path
    df.write.option("maxRecordsPerFile", ROWS_PER_RUN).parquet(path)
    materialized_df = scan_with_split_size(
        spark,
        lambda session: session.read.schema(schema).parquet(path),
        STORED_BYTES_PER_RUN,
        pack_files=False,
    )
    return _mark_materialized(materialized_df, folder)


def _mark_materialized(df: DataFrame, folder: Folder) -> DataFrame:
    _FOLDER_BY_STEP[df] = folder
    _TEMPORARY_STEPS.get([]).append(df)
    return df


def release(*dfs: DataFrame) -> None:
    """Delete the files that `materialize` wrote for `dfs`, skipping non-materialized DataFrames."""
    for df in dfs:
        if folder := _FOLDER_BY_STEP.pop(df, None):
            file_system, path = folder._resolve()
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the DataFrames materialized inside this context when it exits.

    Yields a variant of `materialize` for results that must outlive the context.
    """
    outer_dfs = _TEMPORARY_STEPS.get([])
    created_dfs = []
    retained_dfs = []

    def materialize_and_retain(df: DataFrame) -> DataFrame:
        retained_dfs.append(materialize(df))
        return retained_dfs[-1]

    token = _TEMPORARY_STEPS.set(created_dfs)
    try:
        yield materialize_and_retain
    finally:
        _TEMPORARY_STEPS.reset(token)
        outer_dfs.extend(df for df in created_dfs if df in retained_dfs)
        release(*(df for df in created_dfs if df not in retained_dfs))
