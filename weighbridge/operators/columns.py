"""Narrow transformations for reshaping DataFrames. None of them triggers a shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, raise_error
from pyspark.sql.types import StructType

from weighbridge.functions.parsing import parse_quantity


def measure_name(column: str, unit: str) -> str:
    """Return the numeric column name for a text column, e.g. top_speed in km/h is top_speed_kmh."""
    return f"{column}_{re.sub('[^a-z0-9]', '', unit.lower())}"


def derive_measures(
    df: DataFrame,
    units: Mapping[str, str],
    parser: Callable[[Column, str], Column] = parse_quantity,
) -> DataFrame:
    """Add a parsed numeric column for each text column in `units`, keeping the source columns."""
    return df.withColumns(
        {
            measure_name(name, unit): parser(col(name), unit)
            for name, unit in units.items()
        }
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns while preventing predicate pushdown.

    To push a filter down, Spark inlines a column's whole expression at every reference, then
    evaluates it again for the output. Filters cannot be pushed through `explode`, so here each
    column is evaluated once. Use a plain `where` for conditions on stored columns.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).filter("_keep").drop("_keep")
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` to `schema`, filling missing columns with nulls and dropping extra columns."""
    return df.to(schema.toNullable())


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply `conform_to_schema` and fail on a null in any non-nullable column of `schema`."""
    not_null_checks = {
        field.name: coalesce(field.name, raise_error(f"{field.name} is required."))
        for field in schema
        if not field.nullable
    }
    return conform_to_schema(df, schema).withColumns(not_null_checks)


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value`, preserving nulls and the `keep` columns."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")
