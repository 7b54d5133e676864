"""Load a snapshot into the target with an inferred schema, so new source keys become columns.

Keys that differ only in case are different columns, so the folders should belong to a
`case_sensitive_session`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    lit,
    map_from_entries,
    regexp_replace,
    struct,
    when,
)

from weighbridge.functions.json_text import (
    extract_array_objects,
    canonical_json,
    decode_object,
    field_types,
    append_keys,
)
from weighbridge.operators.gate import tally
from weighbridge.operators.rules import Limits, filter_valid_rows
from weighbridge.plans.transform import parse_documents
from weighbridge.schema import REQUIRED_COLUMNS, WEIGHT_UNITS
from weighbridge.shipping import ship_package
from weighbridge.sinks.bucketed import BucketedTable
from weighbridge.sources.stage import Stage, IncompleteWriteError
from weighbridge.specs import PARSED_WEIGHTS, WEIGHT_LIMITS, curate, spec_rules
from weighbridge.storage import Folder, materialize, temporary_steps

MAX_COLUMNS = 2_000

_RECORD_KEY = {"file_id": "long", "record_no": "int"}
_CURATED_FIELDS = ("year", *PARSED_WEIGHTS.values())
# The validation rules need these columns even if no record has a value for them.
_EXPECTED_JSON_TYPES = dict.fromkeys(
    [*REQUIRED_COLUMNS, *WEIGHT_UNITS], {"string"}
) | dict.fromkeys(_CURATED_FIELDS, {"number"})
_NESTED_JSON_TYPES = {"array", "object"}


@dataclass(frozen=True)
class OpenSchemaStage:
    """A JSON Lines stage whose schema is inferred on read. Duplicate keys use the last value."""

    folder: Folder
    max_columns: int = MAX_COLUMNS

    def write(self, lines_df: DataFrame) -> None:
        self.folder.mark_unfinished()
        lines_df.write.mode("overwrite").text((self.folder / "rows").path)
        self.folder.mark_finished()

    def read(self) -> DataFrame:
        """Read the stage with one column per JSON key and its inferred type as `kind` metadata.

        Keys with mixed types fall back to "string". Numbers are read as doubles and booleans as
        booleans. Everything else is read as a string, with nested values serialized as JSON.
        """
        if self.folder.manifest() is None:
            raise IncompleteWriteError(
                f"The stage at {self.folder.path} is absent or half written."
            )
        ship_package(self.folder.spark)
        lines_df = self.folder.spark.read.text((self.folder / "rows").path)
        types_by_key = _EXPECTED_JSON_TYPES | self._json_types(lines_df)
        record = decode_object(col("value"), [*_RECORD_KEY, *types_by_key])
        key_cols = (
            col("record")[name].cast(dtype).alias(name)
            for name, dtype in _RECORD_KEY.items()
        )
        value_cols = (
            _cast_json_column(name, types) for name, types in types_by_key.items()
        )
        return lines_df.withColumn("record", record).select(*key_cols, *value_cols)

    def _json_types(self, lines_df: DataFrame) -> dict[str, set[str]]:
        fields_df = lines_df.select(inline(field_types(col("value")))).distinct()
        non_key_df = fields_df.filter(~col("field_name").isin(*_RECORD_KEY))
        rows = (
            non_key_df.groupBy("field_name")
            .agg(collect_set("json_type"))
            .take(self.max_columns + 1)
        )
        if len(rows) > self.max_columns:
            raise ValueError(
                f"The records have more than {self.max_columns} distinct keys."
            )
        non_null_types = ((name, set(types) - {"null"}) for name, types in sorted(rows))
        return {
            name: types or _EXPECTED_JSON_TYPES.get(name, {"string"})
            for name, types in non_null_types
        }


def _cast_json_column(name: str, json_types: set[str]) -> Column:
    text = col("record")[name]
    (json_type,) = json_types if len(json_types) == 1 else ["string"]
    if json_types <= _NESTED_JSON_TYPES:
        text = canonical_json(text)
    elif json_types & _NESTED_JSON_TYPES:
        is_nested = map_from_entries(field_types(col("value")))[name].isin(
            *_NESTED_JSON_TYPES
        )
        text = when(is_nested, canonical_json(text)).otherwise(text)
    spark_type = {"number": "double", "boolean": "boolean"}.get(json_type, "string")
    return text.cast(spark_type).alias(name, metadata={"kind": json_type})


def load_open_schema(
    documents: DataFrame, base_dir: Folder, limits: Limits = WEIGHT_LIMITS
) -> BucketedTable:
    """Stage all records from JSON array documents and overwrite the target with the valid ones.

    Return the target, which has one column per key. `base_dir` also holds the staged records
    (`stage`), the corrupt document report (`unreadable`) and rejection counts per rule (`kept_out`).
    """
    stage = OpenSchemaStage(base_dir / "stage")
    rules = spec_rules(limits)
    with temporary_steps():
        records_df, _ = parse_documents(
            documents, extract_array_objects(col("content")), base_dir / "unreadable"
        )
        stage.write(_to_curated_json_lines(records_df))
    with temporary_steps():
        staged_df = materialize(stage.read())
        counts_df = tally(staged_df, rules)
        Stage(base_dir / "kept_out", counts_df.schema).write(counts_df)
        target = BucketedTable(
            base_dir / "target", staged_df.schema, tuple(_RECORD_KEY), ("year",)
        )
        target.replace(filter_valid_rows(staged_df, rules))
    return target


def _to_curated_json_lines(records_df: DataFrame) -> DataFrame:
    """Format each record as one JSON line, appending curated values to override the raw ones."""
    checked_fields = decode_object(col("record"), ["year", *WEIGHT_UNITS]).alias(
        "checked"
    )
    curated_df = curate(
        records_df.select("*", checked_fields).select(
            *_RECORD_KEY, "record", "checked.*"
        )
    )
    json_line = regexp_replace("record", r"[\r\n]+", " ")
    return curated_df.select(append_keys(json_line, *_RECORD_KEY, *_CURATED_FIELDS))


def unpivot_non_null_values(df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null value: record key, column name, type, and text or number."""

    def to_value_struct(name: str, json_type: str) -> Column:
        value = col(f"`{name.replace('`', '``')}`")
        text, number = (
            (lit(None), value) if json_type == "number" else (value, lit(None))
        )
        return struct(
            lit(name).alias("column_name"),
            lit(json_type).alias("column_kind"),
            text.cast("string").alias("value_text"),
            number.cast("double").alias("value_number"),
        )

    fields = (field for field in df.schema if field.name not in _RECORD_KEY)
    structs = array(
        *(
            to_value_struct(field.name, field.metadata.get("kind", "string"))
            for field in fields
        )
    )
    return df.select(*_RECORD_KEY, inline(structs)).dropna(
        "all", subset=["value_text", "value_number"]
    )
