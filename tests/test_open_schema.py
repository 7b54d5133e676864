"""Test loading without a declared schema against a reference parse of the same files."""

import json
from collections import defaultdict

from tests.support import (
    collect_multiset,
    collect_dicts,
    run_sql,
    make_spec,
    write_parquet,
)
from weighbridge.plans import queries
from weighbridge.plans.open_schema import load_open_schema
from weighbridge.sources.tables import TABLE_SCHEMAS
from weighbridge.sql_fragments import RAW_FROM_RECORD, validate_sql, explode_objects_sql

JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}
RECORDS = f"(SELECT *, {RAW_FROM_RECORD} FROM {explode_objects_sql('snapshot_files', 'content')})"


def without_nulls(fields):
    return {key: value for key, value in fields.items() if value is not None}


def reference_cells(data_dir):
    rows = run_sql(f"FROM {validate_sql(RECORDS)}", data_dir).to_pylist()
    types_by_column = defaultdict(set)
    for row in rows:
        curated = {
            name: row[name] for name in ("year", "dry_weight_kg", "total_weight_kg")
        }
        row["cells"] = without_nulls(
            json.loads(row["record"], object_hook=without_nulls) | curated
        )
        for name, value in row["cells"].items():
            types_by_column[name].add(JSON_TYPE_NAMES[type(value)])
    for row in (row for row in rows if not row["broken"]):
        for name, value in row["cells"].items():
            column_type = (
                min(types_by_column[name])
                if len(types_by_column[name]) == 1
                else "string"
            )
            serialised = json.dumps(
                value, ensure_ascii=False, sort_keys=True, separators=(",", ":")
            )
            text = value if isinstance(value, str) else serialised
            typed_values = (None, value) if column_type == "number" else (text, None)
            yield row["file_id"], row["record_no"], name, column_type, *typed_values


def test_every_key_becomes_a_column(spark, any_data_dir):
    expected = dict.fromkeys(reference_cells(any_data_dir), 1)
    assert collect_multiset(queries.open_schema_load(spark, any_data_dir)) == expected


def test_preserves_unusual_keys_and_mixed_type_values(spark, tmp_path):
    records = [
        make_spec(
            Make="upper",
            mixed={"b": None, "é": [None], "a": {"z": 1, "y": "ß"}},
            abs=True,
        ),
        make_spec(
            mixed='{"b": 1,  "a": 2}',
            gears=6,
            **{"a.b `c`": [], "total_weight_kg": "own"},
        ),
        make_spec(mixed=7, gears=5.5, abs=False, never=None, year="soon"),
    ]
    files = [
        {"file_id": 2**60 + 1, "content": json.dumps(["error", *records], indent=1)}
    ]
    write_parquet(
        tmp_path / "snapshot_files.parquet", files, TABLE_SCHEMAS["snapshot_files"]
    )
    cells = collect_multiset(queries.open_schema_load(spark, str(tmp_path)))
    assert cells and cells == dict.fromkeys(reference_cells(tmp_path), 1)


def test_reload_overwrites_schema_and_reports_rejected_input(spark, folder):
    def load(*contents):
        documents_df = spark.createDataFrame(
            enumerate(contents), "file_id long, content string"
        )
        return load_open_schema(documents_df, folder).read()

    assert "colour" in load(json.dumps([make_spec(colour="red")])).columns
    reloaded_df = load(
        json.dumps([make_spec(gears=6), make_spec(total_weight="9 kg")]), "[{"
    )
    assert "colour" not in reloaded_df.columns and collect_multiset(
        reloaded_df, "gears"
    ) == {6: 1}
    (counts,) = collect_dicts(spark.read.parquet((folder / "kept_out" / "rows").path))
    assert (counts["n_rows"], counts["below_min"], counts["above_max"]) == (2, 1, 0)
    assert collect_multiset(
        spark.read.parquet((folder / "unreadable" / "rows").path), "file_id"
    ) == {1: 1}
