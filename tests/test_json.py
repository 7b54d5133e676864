"""Test strict JSON handling against Python's built-in parser. All malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit, posexplode

from tests.support import apply_column_function, collect_multiset
from weighbridge.functions.json_text import (
    count_objects,
    decode_array,
    field_types,
    is_json_array,
    is_json_object,
    append_key,
)
from weighbridge.plans.transform import conform_lines, transform_documents
from weighbridge.schema import CURATED_SCHEMA
from weighbridge.sources.documents import read_documents, write_documents
from weighbridge.sources.records import parse_array_records, discover_keys
from weighbridge.sources.stage import Stage

VALID_JSON = [
    '[{"a": "x\\"}", "b": [1, {"a": 2}]}, {}]',
    '["{}", null, {"a": 10}]',
    '{"a": "y"}',
]


def generate_mutated_json():
    """Yield truncations, character deletions and insertions at every position of each valid input."""
    insertions = ["]", "[", "}", ",", '"', "'", "\n", "\\", "NaN", "],[", "0"]
    for text in VALID_JSON:
        for index in range(len(text) + 1):
            prefix, suffix = text[:index], text[index:]
            yield from (prefix, prefix + suffix[1:])
            yield from (prefix + insertion + suffix for insertion in insertions)


def try_parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("function", "kind"), [(is_json_array, list), (is_json_object, dict)]
)
def test_validation_matches_strict_parser(spark, function, kind):
    expected = {
        text: isinstance(try_parse_json(text), kind) for text in generate_mutated_json()
    } | {None: False}
    assert apply_column_function(spark, function, expected) == expected


def test_only_objects_in_valid_arrays_are_counted(spark):
    def count_dicts(value):
        return (
            sum(isinstance(item, dict) for item in value)
            if isinstance(value, list)
            else None
        )

    expected = {
        text: count_dicts(try_parse_json(text)) for text in generate_mutated_json()
    }
    assert apply_column_function(spark, count_objects, expected) == expected


def test_decode_array_returns_strings_and_keeps_last_duplicate_key(spark):
    expected = {
        '[{"a": "1", "a": " 2 ", "A": "3"}, {"a": 2019}]': [
            {"a": " 2 "},
            {"a": "2019"},
        ],
        '[{"a": "1", "a": null}, "{}", {"a": true}]': [
            {"a": None},
            None,
            {"a": "true"},
        ],
        '{"a": "an error object"}': None,
    }
    assert (
        apply_column_function(spark, lambda text: decode_array(text, ["a"]), expected)
        == expected
    )


def test_field_types_reports_quoted_values_as_strings(spark):
    text = '{"a": "1", "b": 1, "c": "{}", "d": {}, "e": "x", "e": null, "f": [], "g": false}'
    fields = apply_column_function(spark, field_types, [text])[text]
    assert {field["field_name"]: field["json_type"] for field in fields} == dict(
        zip(
            "abcdefg",
            ["string", "number", "string", "object", "null", "array", "boolean"],
        )
    )


def test_append_key_extends_any_object(spark):
    texts = ["{}", "{ }", '{"a": {}}', '{"a": "{"}']
    results = apply_column_function(
        spark, lambda text: append_key(text, "was", text), texts
    )
    assert all(
        json.loads(results[text]) == json.loads(text) | {"was": text} for text in texts
    )


def test_writes_one_file_per_document_and_preserves_file_id(spark, folder):
    contents = ["", "[]", "[]", '[\r\n{"make": "Żubr"}]', "[{"]
    archive_df = spark.range(1).select(
        posexplode(lit(contents)).alias("file_id", "content")
    )
    for _ in range(2):
        write_documents(archive_df, folder / "100% raw")
    documents_df = read_documents(folder / "100% raw")
    assert collect_multiset(documents_df, "file_id", "content") == {
        (file_id, f"{content}\n"): 1 for file_id, content in enumerate(contents)
    }
    report_df = transform_documents(
        documents_df, Stage(folder / "stage", CURATED_SCHEMA), folder / "bad"
    )
    assert collect_multiset(report_df, "file_id", "n_bytes") == {(0, 1): 1, (4, 3): 1}


@pytest.fixture
def documents(folder, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "whole.json").write_text(
        '[\n {"make": "Acme"},\n {"colour": "red"}\n]'
    )
    (tmp_path / "raw" / "cut.json").write_text('[{"make": "Lost", "abs": 1}, {"ma')
    return read_documents(folder / "raw")


def test_documents_can_be_read_without_a_declared_schema(documents):
    keys = discover_keys(documents)
    assert keys == ["colour", "make"]
    assert collect_multiset(parse_array_records(documents, keys)) == {
        (None, "Acme"): 1,
        ("red", None): 1,
    }


def test_malformed_document_is_reported_and_produces_no_rows(documents, folder):
    stage = Stage(folder / "stage", CURATED_SCHEMA, "json")
    (reported_path,) = collect_multiset(
        transform_documents(documents, stage, folder / "report"), "file"
    )
    assert reported_path.endswith("/cut.json")
    assert collect_multiset(stage.read(), "make") == {"Acme": 1, None: 1}
    assert stage.read().schema == CURATED_SCHEMA


def test_malformed_line_is_quarantined_unchanged(spark, folder):
    lines_df = spark.sql(
        """SELECT * FROM VALUES (1, '{"z": 1, "make": "Acme", "b": 2}'), (2, '{"make": "Ac')
        AS lines (line_id, payload)"""
    )
    quarantine = Stage(folder, lines_df.schema)
    records_df = conform_lines(lines_df, quarantine)
    assert collect_multiset(records_df, "line_id", "make", "unknown_keys") == {
        (1, "Acme", "b,z"): 1
    }
    assert collect_multiset(quarantine.read()) == {(2, '{"make": "Ac'): 1}
