"""JSON Lines writer settings shared by snapshots and stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

LINES_PER_FILE = 200_000


def lines_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that uses gzip, since every line repeats the same keys.

    Gzip is not splittable, so the number of records per file is capped. Higher compression levels
    are much slower and save little extra space.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", LINES_PER_FILE)
    return writer.option("compression", "gzip").option("zlib.compress.level", "THREE")
