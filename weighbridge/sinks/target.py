"""The interface that a job's target table must implement."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Target(Protocol):
    """A table that supports atomic overwrites."""

    def ensure(self) -> str:
        """Create the table if it does not exist, and return its qualified name."""

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`. On failure, readers still see the old rows."""

    def replace_groups(self, incoming_df: DataFrame, keys_df: DataFrame) -> None:
        """Atomically replace the rows matching `keys_df` with `incoming_df`."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def part_with(self, df: DataFrame) -> Target:
        """Return the smallest independently readable and replaceable subset with the keys in `df`."""
