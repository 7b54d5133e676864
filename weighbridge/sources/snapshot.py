"""Raw snapshot storage: unmodified service records in JSON Lines format."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructType

from weighbridge.functions.json_text import encode_object
from weighbridge.schema import RAW_SCHEMA, prepend_fields
from weighbridge.sources.lines import lines_writer
from weighbridge.sources.stage import IncompleteWriteError
from weighbridge.storage import Folder, generate_unique_name


def as_json_lines(df: DataFrame) -> DataFrame:
    """Serialize rows losslessly to the snapshot format, a single `record_json` column."""
    return df.select(encode_object(df.columns).alias("record_json"))


@dataclass(frozen=True)
class RawSnapshot:
    """Gzipped JSON Lines in `<folder>/records/pass_no=<n>`, committed by writing a manifest.

    The first pass is the initial extract; later passes append records for previously failed cells.
    Lines are stored as raw text to preserve keys that are not yet in any schema. The manifest
    records the snapshot's request and the number of committed passes. Only those passes are read.
    """

    folder: Folder

    @property
    def records_path(self) -> str:
        return (self.folder / "records").path

    @property
    def version(self) -> str:
        """Version identifier that changes whenever the records change."""
        return self._manifest()["version"]

    @property
    def n_passes(self) -> int:
        return self._manifest()["n_passes"]

    def answers(self, request: str) -> bool:
        """Return whether the snapshot is committed and was created for `request`."""
        manifest = self.folder.manifest()
        return manifest is not None and manifest["request"] == request

    def replace(self, lines: DataFrame, request: str | None = None) -> None:
        """Overwrite the entire snapshot with the `record_json` column of `lines`."""
        self.folder.mark_unfinished()
        (
            lines_writer(lines.select("record_json", lit(1).alias("pass_no")))
            .option("partitionOverwriteMode", "static")
            .partitionBy("pass_no")
            .text(self.records_path)
        )
        self._pass_folder(1).create()
        self._finish(request, n_passes=1)

    def add_pass(self, lines: DataFrame) -> None:
        """Append `lines` to a committed snapshot. An interrupted write leaves it unchanged."""
        pass_no = self.n_passes + 1
        lines_writer(lines.select("record_json")).text(self._pass_folder(pass_no).path)
        self._finish(self._manifest()["request"], n_passes=pass_no)

    def read(self, schema: StructType = RAW_SCHEMA) -> DataFrame:
        return self.read_passes(schema).drop("pass_no")

    def read_passes(self, schema: StructType = RAW_SCHEMA) -> DataFrame:
        """Read the committed records, including the `pass_no` partition column."""
        is_committed = col("pass_no") <= self.n_passes
        reader = self.folder.spark.read.schema(
            prepend_fields(schema, pass_no=IntegerType())
        )
        return reader.json(self.records_path, mode="FAILFAST").filter(is_committed)

    def read_lines(self) -> DataFrame:
        """Read the committed lines as unparsed text in a `record_json` column."""
        committed_paths = [
            self._pass_folder(pass_no).path for pass_no in range(1, self.n_passes + 1)
        ]
        return self.folder.spark.read.text(committed_paths).select(
            col("value").alias("record_json")
        )

    def _pass_folder(self, pass_no: int) -> Folder:
        return self.folder / "records" / f"pass_no={pass_no}"

    def _finish(self, request: str | None, n_passes: int) -> None:
        self.folder.mark_finished(
            request=request, n_passes=n_passes, version=generate_unique_name("snapshot")
        )

    def _manifest(self) -> dict[str, Any]:
        manifest = self.folder.manifest()
        if manifest is None:
            raise IncompleteWriteError(
                f"The snapshot at {self.folder.path} is absent or half written."
            )
        return manifest
