"""Operators that use Parquet row positions to avoid shuffling full rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    conv,
    floor,
    getbit,
    shiftright,
    substring,
)

from weighbridge.operators.joins import broadcast_join_if_small

_FILE = "_place_file"
_ROW = "_place_row"
_STRETCH = "_place_stretch"
_BITMAP = "_place_bitmap"
_ROWS_PER_BITMAP = 32_768


def with_row_positions(scan: DataFrame) -> DataFrame:
    """Add each row's file path and row index to a Parquet scan."""
    return scan.withColumns(
        {_FILE: col("_metadata.file_path"), _ROW: col("_metadata.row_index")}
    )


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add contiguous 0-based row numbers. `df` must hold whole files from `with_row_positions`."""
    rows_before = F.sum("count").over(Window.orderBy(_FILE)) - col("count")
    file_offsets = (
        df.groupBy(_FILE).count().select(_FILE, rows_before.alias(output_col))
    )
    joined = broadcast_join_if_small(df, file_offsets, [_FILE])
    return joined.withColumn(output_col, col(output_col) + col(_ROW)).drop(_FILE, _ROW)


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `df`, which must come from `with_row_positions`, against `keys`.

    Only the key columns are joined. Matching row positions are then recorded in exact bitmaps,
    which take one bit per stored row and so can be broadcast even when the keys are too large.
    """
    bucketed = df.withColumn(_STRETCH, floor(col(_ROW) / _ROWS_PER_BITMAP))
    bit_index = col(_ROW) % _ROWS_PER_BITMAP
    key_positions = bucketed.select(*keys.columns, _FILE, _STRETCH, _ROW)
    bitmaps = (
        broadcast_join_if_small(key_positions, keys, keys.columns, "left_semi")
        .repartition(_FILE, _STRETCH)
        .groupBy(_FILE, _STRETCH)
        .agg(bitmap_construct_agg(bit_index).alias(_BITMAP))
    )
    byte = substring(_BITMAP, (shiftright(bit_index, 3) + 1).cast("int"), 1)
    match_bit = getbit(
        conv(F.hex(byte), 16, 10).cast("int"), (bit_index % 8).cast("int")
    )
    joined = broadcast_join_if_small(bucketed, bitmaps, [_FILE, _STRETCH], "left")
    return joined.filter(~match_bit.eqNullSafe(1)).drop(_FILE, _ROW, _STRETCH, _BITMAP)
