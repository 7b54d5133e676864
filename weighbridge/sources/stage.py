"""Staging directory that one task overwrites and downstream tasks read with a declared schema."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weighbridge.operators.columns import conform_to_schema
from weighbridge.sources.lines import lines_writer
from weighbridge.storage import Folder


class IncompleteWriteError(RuntimeError):
    """Raised when reading a folder that is missing or whose last write did not complete."""


@dataclass(frozen=True)
class Stage:
    """Staged data in `<folder>/rows`, readable only after a manifest commits the write.

    The schema is never inferred, so it is preserved for empty stages and all-null columns.
    `file_format` "json" writes gzipped JSON Lines. Parquet allows column pruning, so validation
    reads only the columns it checks.
    """

    folder: Folder
    schema: StructType
    file_format: Literal["parquet", "json"] = "parquet"

    @property
    def rows_path(self) -> str:
        return (self.folder / "rows").path

    def write(self, df: DataFrame, origin: str | None = None) -> None:
        """Overwrite the staged data. `origin` identifies its source and is checked by `holds`."""
        self.folder.mark_unfinished()
        self._write_rows(conform_to_schema(df, self.schema))
        self.folder.mark_finished(origin=origin)

    def _write_rows(self, df: DataFrame) -> None:
        writer = (
            lines_writer(df)
            if self.file_format == "json"
            else df.write.mode("overwrite")
        )
        writer.format(self.file_format).save(self.rows_path)

    def holds(self, origin: str) -> bool:
        """Return whether the stage is committed and was built from `origin`."""
        return self.folder.manifest() == {"origin": origin}

    def read(self) -> DataFrame:
        if self.folder.manifest() is None:
            raise IncompleteWriteError(
                f"The stage at {self.folder.path} is absent or half written."
            )
        reader = self.folder.spark.read.schema(self.schema).format(self.file_format)
        return reader.option("mode", "FAILFAST").load(self.rows_path)
