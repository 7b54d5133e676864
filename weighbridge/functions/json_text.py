"""Strict JSON parsing and encoding for string columns.

Spark's JSON functions are permissive: they accept single quotes, ignore trailing content and
parse a single object as a one-element array. That would turn error pages and corrupt files into
records, so all external input is decoded through this module.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_PREFIX = "$"

# Randomly generated per process so that it cannot collide with input data.
_SENTINEL = uuid.uuid4().hex


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, binding it to a lambda variable to avoid recomputation."""
    return transform(F.array(value), func)[0]


def _prefix_strings(text: Column) -> Column:
    """Prefix every JSON string literal so that "1" and 1 stay distinct when parsed as strings."""
    return regexp_replace(text, _STRING_LITERAL, rf'"\{_STRING_PREFIX}$1"')


def _parse_array(text: Column, element_type: DataType, sentinel: object) -> Column:
    """Parse `text` as exactly one JSON array of `element_type`, or return null.

    The input is parsed between two arrays holding `sentinel`, an element containing `_SENTINEL`.
    They remain adjacent to it after parsing only if the input is exactly one complete value.
    """
    sentinel_json = json.dumps([sentinel])
    wrapped = concat(
        lit(f'{{"parts":[{sentinel_json},'), text, lit(f",{sentinel_json}]}}")
    )
    schema = (
        StructType()
        .add("parts", ArrayType(ArrayType(element_type)))
        .add("error", "string")
    )

    def unwrap(parsed: Column) -> Column:
        before, elements, after = (get(parsed["parts"], index) for index in range(3))
        sentinels_match = before.cast("string").contains(_SENTINEL) & (after == before)
        return when(parsed["error"].isNull() & sentinels_match, elements)

    return _evaluate_once(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def _parse_array_elements(text: Column) -> Column:
    return _parse_array(text, StringType(), _SENTINEL)


def _record_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(key, StringType()) for key in keys])


def _parse_objects(text: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON array of objects and nulls into structs with one string field per key.

    Return null for any other input.
    """
    return _parse_array(text, _record_schema(keys), {keys[0]: _SENTINEL})


def _parse_objects_without_fields(text: Column) -> Column:
    """Call `_parse_objects` with a dummy key. Skipping fields is much cheaper than copying them."""
    return _parse_objects(text, ["seal"])


def is_json_array(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON array, possibly empty. Never returns null."""
    return (
        _parse_objects_without_fields(text).isNotNull()
        | _parse_array_elements(text).isNotNull()
    )


def count_objects(text: Column) -> Column:
    """Count the objects in a JSON array. Return null unless `text` is exactly one valid array."""
    parsed_arrays = (_parse_objects_without_fields(text), extract_array_objects(text))
    return coalesce(*(array_size(array_compact(objects)) for objects in parsed_arrays))


def extract_array_objects(text: Column) -> Column:
    """Extract each object in a JSON array as a JSON string, with null for non-object elements.

    Return null unless `text` is exactly one valid array.
    """
    # Once elements are parsed as strings, a string starting with a brace looks like an object.
    # Only reparse to disambiguate when the array may contain such a string.
    may_be_ambiguous = text.contains('"{') | text.contains('"\\u007')
    prefixed_elements = from_json(_prefix_strings(text), "array<string>")
    return _evaluate_once(
        _parse_array_elements(text),
        lambda elements: zip_with(
            elements,
            when(may_be_ambiguous, prefixed_elements).otherwise(elements),
            lambda element, unambiguous: when(unambiguous.startswith("{"), element),
        ),
    )


def decode_array(text: Column, keys: Sequence[str]) -> Column:
    """Decode a JSON array into structs with one string field per key.

    Invalid input and non-object elements become null, as in `extract_array_objects`. Keys must
    match exactly, and duplicate keys take the last value. Missing keys and JSON nulls become null;
    other non-string values are returned as JSON text. The common case, an array of only objects,
    needs a single parse; other arrays are decoded element by element.
    """
    return coalesce(
        _parse_objects(text, keys),
        transform(
            extract_array_objects(text),
            lambda element: from_json(element, _record_schema(keys)),
        ),
    )


def _parse_single_element(text: Column, parse: Callable[[Column], Column]) -> Column:
    """Wrap `text` in an array and apply `parse`. Return the element if exactly one, else null."""
    return _evaluate_once(
        parse(concat(lit("["), text, lit("]"))),
        lambda elements: when(array_size(elements) == 1, get(elements, 0)),
    )


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON object. Never returns null."""
    return _parse_single_element(text, _parse_objects_without_fields).isNotNull()


def decode_object(text: Column, keys: Sequence[str]) -> Column:
    """Decode exactly one valid JSON object using the rules of `decode_array`, or return null."""
    return _parse_single_element(text, lambda array: _parse_objects(array, keys))


def encode_object(columns: Sequence[str]) -> Column:
    """Encode `columns` as a single-line JSON object, omitting null values."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})


def append_key(text: Column, key: str, value: Column) -> Column:
    """Append a key-value pair to a JSON object, leaving its existing fields unchanged."""
    return append_keys(text, value.alias(key))


def append_keys(text: Column, *columns: str | Column) -> Column:
    """Append `columns` to a JSON object, keyed by column name. Null values are included."""
    unclosed_json = regexp_replace(text, r"\s*\}\s*\z", "")
    new_fields = substr(
        to_json(struct(*columns), {"ignoreNullFields": "false"}), lit(2)
    )
    return concat(
        unclosed_json, when(unclosed_json.endswith("{"), "").otherwise(","), new_fields
    )


def object_entries(text: Column) -> Column:
    """Convert a valid JSON object to an array of (key, value) structs with string values.

    Duplicate keys take the last value.
    """

    def deduplicate_entries(fields: Column) -> Column:
        keys = map_keys(fields)
        entries = map_entries(fields)
        deduplicated = F.filter(
            entries,
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, size(keys)), entry["key"]
            ),
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            deduplicated
        )

    return _evaluate_once(from_json(text, "map<string,string>"), deduplicate_entries)


def field_types(text: Column) -> Column:
    """Return an array of (field_name, json_type) for the top-level keys of a valid JSON object."""

    def describe_field(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char == _STRING_PREFIX, "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = substr(entry["key"], lit(2))
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    return transform(object_entries(_prefix_strings(text)), describe_field)


def canonical_json(text: Column) -> Column:
    """Canonicalise JSON: sort keys, drop null fields and remove optional whitespace and escapes.

    Return null for invalid JSON. This is the only function in this module that needs a Python UDF.
    """

    @arrow_udf("string")
    def canonicalise_udf(json_strings: pa.Array) -> pa.Array:
        encoded = json_strings.dictionary_encode()
        canonical = pa.array(
            map(_canonicalise_json_text, encoded.dictionary.to_pylist()), pa.string()
        )
        return canonical.take(encoded.indices)

    return canonicalise_udf(text)


def _canonicalise_json_text(text: str) -> bytes | None:
    def drop_null_fields(fields: dict[str, Any]) -> dict[str, Any]:
        return {key: value for key, value in fields.items() if value is not None}

    try:
        value = json.loads(text, object_hook=drop_null_fields)
    except ValueError:
        return None
    compact_json = json.dumps(
        value, ensure_ascii=False, sort_keys=True, separators=(",", ":")
    )
    return compact_json.encode(errors="replace")
