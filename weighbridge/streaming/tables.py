"""Parquet sinks that append or upsert each streaming micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weighbridge.operators.columns import conform_to_schema
from weighbridge.operators.joins import prefilter
from weighbridge.sources.stage import Stage
from weighbridge.storage import Folder, ManagedFolders

RETAINED_EPOCHS = 8


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one partition per micro-batch."""

    folder: Folder
    schema: StructType

    def append(self, df: DataFrame, epoch_id: int) -> None:
        partition = self.folder / f"epoch={epoch_id}"
        conform_to_schema(df, self.schema).write.mode("overwrite").parquet(
            partition.path
        )

    def read(self) -> DataFrame:
        return self.folder.read_parquet(self.schema).drop("epoch")


@dataclass(frozen=True)
class UpsertTable:
    """A table in which each micro-batch can insert or update rows.

    `merge` reduces any mix of existing and new rows to the desired table contents, for example the
    latest row per key. Its result must not depend on how the rows are grouped into calls.

    Rewriting the whole table for each micro-batch would get more expensive as it grows, so it uses
    LSM-style compaction. Data is stored in parts covering 1, 2, 4, ... micro-batches, and new rows
    are compacted with parts of equal or smaller size, like carries in a binary counter: after 6
    micro-batches the parts are 4 and 6, after 7 they are 4, 6 and 7, and after 8 there is only 8.
    Over n micro-batches, a row is rewritten log(n) times and a reader merges at most log(n) parts.

    A superseded part is retained for `retained_epochs` more micro-batches so that in-flight reads
    can finish. It is then deleted, but only if the current run wrote it.
    """

    folder: Folder
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    retained_epochs: int = RETAINED_EPOCHS
    _own_parts: ManagedFolders = field(
        default_factory=ManagedFolders, init=False, compare=False
    )

    def upsert(self, df: DataFrame, epoch_id: int) -> None:
        """Upsert the rows of micro-batch `epoch_id`. Epochs must be consecutive, starting at 0."""
        part = self._part(epoch_id + 1)
        if part.folder.manifest() is not None:
            return
        ids_to_compact = _get_active_parts(epoch_id) - _get_active_parts(epoch_id + 1)
        self._own_parts.create(part.folder)
        part.write(
            self.merge(self._union(ids_to_compact, conform_to_schema(df, self.schema)))
        )
        if (expired_epoch := epoch_id - self.retained_epochs) >= 0:
            for part_id in _get_active_parts(expired_epoch) - _get_active_parts(
                expired_epoch + 1
            ):
                self._own_parts.remove(self._part(part_id).folder)

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        part_ids = _get_active_parts(self._n_epochs())
        if not part_ids:
            return self._part(0).folder.read_parquet(self.schema)
        df = self._union(part_ids)
        return (
            df if len(part_ids) == 1 else conform_to_schema(self.merge(df), self.schema)
        )

    def rows_around(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, possibly with a few false positives.

        All other rows are filtered out before the shuffle.
        """
        part_ids = _get_active_parts(self._n_epochs())
        return (
            self.merge(prefilter(self._union(part_ids), keys_df))
            if part_ids
            else self.read()
        )

    def superseded(self) -> list[Folder]:
        """List superseded parts that are still within retention or were left by earlier runs."""
        n_epochs = self._n_epochs()
        inactive_ids = (
            n for n in self._numbers() if n not in _get_active_parts(n_epochs)
        )
        return [
            self._part(part_id).folder for part_id in inactive_ids if part_id < n_epochs
        ]

    def _part(self, part_id: int) -> Stage:
        return Stage(self.folder / f"part_{part_id}", self.schema)

    def _union(self, part_ids: Iterable[int], *extra_dfs: DataFrame) -> DataFrame:
        part_dfs = [self._part(part_id).read() for part_id in sorted(part_ids)]
        return reduce(DataFrame.unionByName, [*part_dfs, *extra_dfs])

    def _numbers(self) -> list[int]:
        names = (name for name in self.folder.names() if name.startswith("part_"))
        return sorted(int(name.removeprefix("part_")) for name in names)

    def _n_epochs(self) -> int:
        part_ids_desc = reversed(self._numbers())
        return next(
            (n for n in part_ids_desc if self._part(n).folder.manifest() is not None), 0
        )


def _get_active_parts(n_epochs: int) -> set[int]:
    """Return the active part IDs after `n_epochs` micro-batches, e.g. {8, 12, 13} for 13."""
    return {n_epochs >> bits << bits for bits in range(n_epochs.bit_length())}
