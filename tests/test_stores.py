"""Tests for snapshots, staging, file layouts and temporary storage."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    collect_multiset,
    collect_dicts,
    create_df,
    make_spec,
    write_parquet,
)
from weighbridge.plans.queries import even_sorted_layout, json_encode
from weighbridge.schema import KEY_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from weighbridge.sinks.layout import file_count
from weighbridge.sources.snapshot import RawSnapshot, as_json_lines
from weighbridge.sources.stage import Stage, IncompleteWriteError
from weighbridge.sources.tables import read_table
from weighbridge.storage import materialize, scratch_folder


def with_failing_column(df):
    return df.withColumn(df.columns[0], raise_error("lost").cast("string"))


def test_json_round_trip_preserves_all_records(spark, any_data_dir):
    rows = collect_dicts(json_encode(spark, any_data_dir))
    records = [json.loads(row["record_json"]) for row in rows]
    decoded = Counter(tuple(map(record.get, RAW_COLUMNS)) for record in records)
    assert decoded == collect_multiset(read_table(spark, any_data_dir, "raw_specs"))
    for row, record in zip(rows, records):
        assert None not in record.values() and row["n_keys"] == len(record)
        assert all(row[name] == record.get(name) for name in KEY_COLUMNS)


def test_stage_overwrites_fully_and_is_unreadable_after_failed_write(spark, folder):
    stage = Stage(folder, RAW_SCHEMA)
    stage.write(create_df(spark, [make_spec(model="Old")]), origin="first")
    stage.write(create_df(spark, [make_spec(model="New")]), origin="second")
    assert collect_multiset(stage.read(), "model") == {"New": 1}
    assert stage.holds("second") and not stage.holds("first")

    with pytest.raises(Exception, match="lost"):
        stage.write(
            with_failing_column(create_df(spark, [make_spec()])), origin="second"
        )
    assert not stage.holds("second")
    with pytest.raises(IncompleteWriteError):
        stage.read()


def test_snapshot_excludes_incomplete_and_replaced_passes(spark, folder):
    def make_json_lines(model):
        return as_json_lines(create_df(spark, [make_spec(model=model)]))

    snapshot = RawSnapshot(folder)
    snapshot.replace(make_json_lines("First"), "grid")
    with pytest.raises(Exception, match="lost"):
        snapshot.add_pass(with_failing_column(make_json_lines("Lost")))
    snapshot.add_pass(make_json_lines("Second"))
    assert collect_multiset(snapshot.read_passes(), "pass_no", "model") == {
        (1, "First"): 1,
        (2, "Second"): 1,
    }

    snapshot.replace(make_json_lines("Fresh"), "other grid")
    assert collect_multiset(snapshot.read(), "model") == {"Fresh": 1}
    assert snapshot.answers("other grid") and not snapshot.answers("grid")


def test_truncated_manifest_is_treated_as_missing(folder):
    (folder / "_manifest.json").write_bytes(b'{"orig')
    assert folder.manifest() is None


@pytest.mark.parametrize("n_repeats", [0, 17, 700])
def test_files_are_balanced_and_sorted_with_skewed_years(spark, tmp_path, n_repeats):
    years = ["2020", "2020", "2020", "2020", "n/a", "2015"] * n_repeats
    write_parquet(
        tmp_path / "raw_specs.parquet", [make_spec(year=year) for year in years]
    )

    stored_rows = collect_dicts(even_sorted_layout(spark, str(tmp_path)))

    assert Counter(row["year"] for row in stored_rows) == Counter(
        {2020: 4 * n_repeats, None: n_repeats, 2015: n_repeats}
    )
    files = defaultdict(dict)
    for row in stored_rows:
        files[row["file_no"]][row["row_no"]] = row["year"] or 0
    assert sorted(files) == list(range(len(files))) and len(files) >= 2 * bool(years)
    for file in files.values():
        assert [file[row_no] for row_no in range(len(file))] == sorted(file.values())
        assert abs(len(file) - len(years) / len(files)) <= 1


def test_file_count_scales_with_row_count():
    assert [file_count(n, cores=8) for n in (99, 100, 10**6, 10**11)] == [
        1,
        2,
        8,
        50_000,
    ]


@pytest.fixture
def session(spark):
    """Return a separate session that allows Spark core configs to be changed."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    return session


def test_materialize_writes_to_shared_checkpoint_dir(session, tmp_path):
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_checkpoint_dir_is_required_outside_local_mode(session, monkeypatch):
    session.conf.set("spark.checkpoint.dir", "")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch_folder(session, "step").exists()

    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "step")
