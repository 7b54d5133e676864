"""Parse records from JSON response bodies, array documents and JSON Lines.

Every field is read as a string because the service may send the same key as either a string or a
number. Fields are cast to their types during curation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    explode,
    json_object_keys,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    sort_array,
    when,
)

from weighbridge.functions.json_text import (
    extract_array_objects,
    decode_array,
    decode_object,
    is_json_object,
)
from weighbridge.operators.columns import filter_without_pushdown
from weighbridge.schema import RAW_COLUMNS


def explode_json_arrays(
    documents: DataFrame, column: str, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Explode JSON arrays in `column` to one row per object: `keep`, `record_no`, `record_json`.

    `record_no` is the object's zero-based index in the original array. Non-object elements are
    dropped, and a value that is not exactly one valid JSON array produces no rows.
    """
    elements = posexplode(extract_array_objects(col(column))).alias(
        "record_no", "record_json"
    )
    return documents.select(*keep, elements).filter(col("record_json").isNotNull())


def decode_json_arrays(
    documents: DataFrame,
    column: str,
    keep: Sequence[str | Column] = (),
    keys: Sequence[str] = RAW_COLUMNS,
) -> DataFrame:
    """Like `explode_json_arrays`, but return one column per key instead of `record_json`."""
    elements = posexplode(decode_array(col(column), keys)).alias("record_no", "record")
    records_df = documents.select(*keep, elements).filter(col("record").isNotNull())
    return records_df.select(*records_df.columns[:-1], "record.*")


def parse_array_records(
    documents: DataFrame, keys: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Flatten the JSON arrays in `content` to one row per record and one column per key."""
    elements = explode(decode_array(col("content"), keys)).alias("record")
    return documents.select(elements).dropna().select("record.*")


def discover_keys(documents: DataFrame, max_keys: int = 2_000) -> list[str]:
    """Return the distinct record keys in `content`, to read documents with no declared schema."""
    keys_df = explode_json_arrays(documents, "content").select(
        explode(json_object_keys("record_json"))
    )
    distinct_keys = sorted(key for (key,) in keys_df.distinct().take(max_keys + 1))
    if len(distinct_keys) > max_keys:
        raise ValueError(f"The records have more than {max_keys} distinct keys.")
    return distinct_keys


def document_contents(documents: DataFrame, elements: Column) -> DataFrame:
    """Parse each document once and explode `elements` into rows of `record_no` and `record`.

    A document that is not a single valid JSON array produces one row with a null `record` and
    its size in `n_bytes`. All input columns except `content` are preserved.
    """
    passthrough_cols = [name for name in documents.columns if name != "content"]
    parsed_df = documents.withColumn("elements", elements)
    n_bytes = when(col("elements").isNull(), octet_length("content")).alias("n_bytes")
    sized_df = parsed_df.select(*passthrough_cols, n_bytes, "elements")
    exploded = posexplode_outer("elements").alias("record_no", "record")
    return sized_df.select(*passthrough_cols, "n_bytes", exploded).dropna(
        "all", subset=["n_bytes", "record"]
    )


def parse_line_records(
    lines: DataFrame, keys: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Parse each `payload` that is one valid JSON object, listing extra keys in `unknown_keys`."""
    passthrough_cols = [name for name in lines.columns if name != "payload"]
    unknown_keys = sort_array(
        array_except(json_object_keys("payload"), lit(list(keys)))
    )
    decoded_df = lines.withColumn("record", decode_object(col("payload"), keys))
    return filter_without_pushdown(decoded_df, col("record").isNotNull()).select(
        *passthrough_cols,
        "record.*",
        array_join(unknown_keys, ",").alias("unknown_keys"),
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_line_records` drops, unchanged."""
    return lines.filter(~is_json_object(col("payload")))
