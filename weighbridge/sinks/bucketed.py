"""A bucketed Parquet table where each load writes only the affected buckets."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from weighbridge.operators.columns import enforce_schema
from weighbridge.operators.places import with_row_positions, exclude_keys
from weighbridge.storage import (
    ROWS_PER_RUN,
    STORED_BYTES_PER_RUN,
    Folder,
    create_empty_df,
    scan_with_split_size,
    temporary_steps,
)

_BUCKET_COLUMN = "_bucket"

# A merge compacts buckets once their file count reaches this multiple of the target file count.
_FRAGMENTATION_LIMIT = 4


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by a hash of `keys`, with a separate folder for each load.

    A load's manifest is written last and maps each bucket to the loads that hold its files, so
    commits are atomic and an interrupted load has no effect. Data files are never modified or
    deleted; `superseded()` lists those that the table no longer references.

    Attributes:
        schema: The schema enforced on write. Non-nullable fields are required.
        keys: The bucketing columns. If empty, there is one bucket and loads skip the shuffle.
        n_buckets: The bucket count for a full overwrite. Defaults to the shuffle partition count.
        buckets: Restricts reads and overwrites to these buckets. Set by `part_with`.
    """

    folder: Folder
    schema: StructType
    keys: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    n_buckets: int | None = None
    buckets: frozenset[str] | None = None

    def ensure(self) -> str:
        if not self._state()["load_no"]:
            self._commit(self._state())
        return self.folder.qualified_path()

    def read(self) -> DataFrame:
        return self._scan(self.folder.spark)

    def read_in_runs(self) -> DataFrame:
        """Read the table in partitions that are small enough to sort in memory."""
        return scan_with_split_size(self.folder.spark, self._scan, STORED_BYTES_PER_RUN)

    def _scan(self, spark: SparkSession) -> DataFrame:
        state = self._state()
        schema = StructType.fromJson(state["schema"]).toNullable()
        paths = [folder.path for folder in self._served(state)]
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else create_empty_df(spark, schema)

    def part_with(self, df: DataFrame) -> BucketedTable:
        affected_buckets = df.select(self._bucket(self._state())).distinct().collect()
        return dataclasses.replace(
            self,
            buckets=frozenset(
                f"{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in affected_buckets
            ),
        )

    def replace(self, df: DataFrame) -> None:
        state = self._state()
        if self.buckets is None:
            self._load(df, self._blank() | {"load_no": state["load_no"]})
        else:
            self._load(df, self._emptied(state))

    def replace_groups(self, incoming_df: DataFrame, keys_df: DataFrame) -> None:
        """Replace the rows matching `keys_df` with `incoming_df`.

        Retained rows are already bucketed, so they are copied without a shuffle unless the buckets
        need compaction.
        """
        state, existing_df = self._state(), self.read()
        if not self._served(state):
            self.replace(incoming_df)
            return
        positioned_df = scan_with_split_size(
            self.folder.spark,
            lambda spark: with_row_positions(self._scan(spark)),
            STORED_BYTES_PER_RUN,
        )
        target_file_count = max(
            len(self.buckets or state["buckets"]), existing_df.count() / ROWS_PER_RUN
        )
        with temporary_steps():
            retained_df = exclude_keys(positioned_df, keys_df)
            if len(existing_df.inputFiles()) < _FRAGMENTATION_LIMIT * target_file_count:
                self._load(incoming_df, self._emptied(state), retained_df)
            else:
                self.replace(retained_df.unionByName(incoming_df))

    def has(self, label: str) -> bool:
        """Return whether rows were appended under `label` since the last full overwrite."""
        return label in self._state()["labels"]

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df` idempotently, skipping the write if `label` was already appended."""
        if not self.has(label):
            state = self._state()
            self._load(df, state | {"labels": [*state["labels"], label]})

    def superseded(self) -> list[Folder]:
        """List replaced bucket folders from earlier loads, safe to delete once readers finish."""
        state = self._state()
        active_folders = set(dataclasses.replace(self, buckets=None)._served(state))
        load_folders = (self._folder_of(load_no) for load_no in range(state["load_no"]))
        bucket_folders = (
            load_folder / name
            for load_folder in load_folders
            for name in _bucket_names(load_folder)
        )
        return [folder for folder in bucket_folders if folder not in active_folders]

    def _load(
        self, df: DataFrame, state: dict[str, Any], retained_df: DataFrame | None = None
    ) -> None:
        def with_bucket(input_df: DataFrame) -> DataFrame:
            return enforce_schema(input_df, self.schema).withColumn(
                _BUCKET_COLUMN, self._bucket(state)
            )

        load_no = state["load_no"] + 1
        bucketed_df = with_bucket(df)
        if self.keys:
            # Unlike a repartition, a rebalance splits a bucket that is too large for one task.
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        if retained_df is not None:
            bucketed_df = bucketed_df.union(with_bucket(retained_df))
        self._write_files(bucketed_df, self._folder_of(load_no))
        for name in _bucket_names(self._folder_of(load_no)):
            state["buckets"].setdefault(name, []).append(load_no)
        self._commit(state)

    def _write_files(self, df: DataFrame, folder: Folder) -> None:
        sorted_df = df.sortWithinPartitions(_BUCKET_COLUMN, *self.sort_by)
        sorted_df.write.mode("overwrite").partitionBy(_BUCKET_COLUMN).parquet(
            folder.path
        )

    def _commit(self, state: dict[str, Any]) -> None:
        load_no = state["load_no"] + 1
        self._folder_of(load_no).mark_finished(**state | {"load_no": load_no})

    def _state(self) -> dict[str, Any]:
        names = sorted(name for name in self.folder.names() if name.startswith("load_"))
        manifests = ((self.folder / name).manifest() for name in reversed(names))
        return next(filter(None, manifests), None) or self._blank()

    def _blank(self) -> dict[str, Any]:
        conf = self.folder.spark.conf
        schema = self.schema.jsonValue()
        n_buckets = self.n_buckets or int(conf.get("spark.sql.shuffle.partitions"))
        return {
            "load_no": 0,
            "schema": schema,
            "n_buckets": n_buckets,
            "buckets": {},
            "labels": [],
        }

    def _emptied(self, state: dict[str, Any]) -> dict[str, Any]:
        names = state["buckets"] if self.buckets is None else self.buckets
        return state | {"buckets": state["buckets"] | {name: [] for name in names}}

    def _served(self, state: dict[str, Any]) -> list[Folder]:
        return [
            self._folder_of(load_no) / name
            for name, load_nos in state["buckets"].items()
            if self.buckets is None or name in self.buckets
            for load_no in load_nos
        ]

    def _bucket(self, state: dict[str, Any]) -> Column:
        return (
            pmod(xxhash64(*self.keys), lit(state["n_buckets"])) if self.keys else lit(0)
        )

    def _folder_of(self, load_no: int) -> Folder:
        return self.folder / f"load_{load_no:09d}"


def _bucket_names(load_folder: Folder) -> list[str]:
    return sorted(
        name for name in load_folder.names() if name.startswith(f"{_BUCKET_COLUMN}=")
    )
