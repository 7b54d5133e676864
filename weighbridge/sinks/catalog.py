"""A Parquet table in the Spark catalog that is replaced atomically."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, element_at, from_json, inline, lit
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from weighbridge.operators.columns import enforce_schema
from weighbridge.operators.joins import replace_groups
from weighbridge.sinks.layout import write_even_sorted
from weighbridge.storage import Folder, materialize_for_sort, temporary_steps

_TYPE_CATEGORIES = {
    IntegralType: "integer",
    FractionalType: "float",
    StringType: "text",
}
_BLUE_GREEN_SLOTS = ("blue", "green")
_DESCRIPTION_SCHEMA = (
    "array<struct<column_no int, column_name string, kind string, required boolean>>"
)


@dataclass(frozen=True)
class CatalogTable:
    """An external table whose location alternates between `<folder>/blue` and `<folder>/green`.

    A load writes to the inactive folder and then points the table at it. Unlike an in-place
    overwrite, this never exposes an empty or partial table to readers, and the new rows may be
    computed from the old ones. Non-nullable fields of `schema` are required.

    With `even`, a load counts its rows and distributes them evenly across files. Otherwise it writes
    them without a shuffle, in files that are small enough to sort by `sort_by` in memory.
    """

    name: str
    schema: StructType
    folder: Folder
    sort_by: tuple[str, ...] = ()
    even: bool = False

    def ensure(self) -> str:
        """Create the table if it does not exist, pointing it at the latest completed load, if any.

        This preserves the data across sessions, even with an in-memory catalog.
        """
        catalog = self.folder.spark.catalog
        if not catalog.tableExists(self.name):
            loads = self._finished_loads()
            location = loads[max(loads)] if loads else self.folder / "empty"
            location.create()
            catalog.createTable(self.name, location.path, "parquet", self._definition())
        table = catalog.getTable(self.name)
        return ".".join([table.catalog, *table.namespace, table.name])

    def _finished_loads(self) -> dict[int, Folder]:
        folders = (self.folder / slot for slot in _BLUE_GREEN_SLOTS)
        return {
            manifest["load_no"]: folder
            for folder in folders
            if (manifest := folder.manifest())
        }

    def _definition(self) -> StructType:
        """Build the table schema, marking required columns in their metadata.

        The catalog does not preserve NOT NULL constraints on Parquet tables.
        """
        return StructType(
            [
                StructField(
                    field.name, field.dataType, True, {"required": not field.nullable}
                )
                for field in self.schema
            ]
        )

    def replace(self, df: DataFrame) -> None:
        validated_df = enforce_schema(df, self.schema)
        inactive_folder = self.folder / (
            "green" if self._location().endswith("/blue") else "blue"
        )
        inactive_folder.mark_unfinished()
        self._write_files(validated_df, inactive_folder)
        inactive_folder.mark_finished(
            load_no=max(self._finished_loads(), default=0) + 1
        )
        self._serve(inactive_folder)

    def part_with(self, df: DataFrame) -> CatalogTable:
        return self

    def replace_groups(self, incoming_df: DataFrame, keys_df: DataFrame) -> None:
        self.replace(replace_groups(self.read(), incoming_df, keys_df))

    def _write_files(self, df: DataFrame, folder: Folder) -> None:
        if self.even:
            write_even_sorted(df, folder, self.sort_by)
            return
        with temporary_steps():
            if self.sort_by:
                df = materialize_for_sort(df).sortWithinPartitions(*self.sort_by)
            df.write.mode("overwrite").parquet(folder.path)

    def _serve(self, folder: Folder) -> None:
        self.folder.spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            {"name": self.name, "path": folder.qualified_path()},
        )

    def _location(self) -> str:
        details_df = self.folder.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        )
        return {row.col_name: row.data_type for row in details_df.collect()}[
            "Location"
        ].rstrip("/")

    def read(self) -> DataFrame:
        return self.folder.spark.table(self.name)

    def describe(self) -> DataFrame:
        """Return one row per column with its catalog definition and non-null count."""
        table_df = self.read()
        columns = [
            {
                "column_no": column_no,
                "column_name": field.name,
                "kind": _get_type_category(field.dataType),
                "required": field.metadata.get("required", not field.nullable),
            }
            for column_no, field in enumerate(table_df.schema, start=1)
        ]
        return (
            table_df.agg(array(*map(count, table_df.columns)).alias("counts"))
            .select(
                inline(from_json(lit(json.dumps(columns)), _DESCRIPTION_SCHEMA)),
                "counts",
            )
            .withColumn("n_filled", element_at("counts", col("column_no")))
            .drop("counts")
        )


def _get_type_category(data_type: DataType) -> str:
    categories = (
        category
        for base_type, category in _TYPE_CATEGORIES.items()
        if isinstance(data_type, base_type)
    )
    return next(categories, data_type.simpleString())
