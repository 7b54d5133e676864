"""Test storage size, shuffle volume and per-task input size of loads. All records are synthetic."""

import gzip
import json
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit, nullif, spark_partition_id

from tests.support import (
    collect_multiset,
    create_df,
    get_physical_plan,
    count_shuffled_rows,
    make_spec,
    write_parquet,
)
from weighbridge import storage
from weighbridge.operators import joins
from weighbridge.plans import queries, refresh, transform
from weighbridge.plans.check import Run
from weighbridge.plans.load import bucketed_spec_table
from weighbridge.plans.merge import FEED_QUARANTINE_SCHEMA, merge_feed
from weighbridge.plans.star import DIMENSIONS, Dimension, StarSchema
from weighbridge.schema import KEY_COLUMNS
from weighbridge.sinks import layout
from weighbridge.sinks.bucketed import BucketedTable
from weighbridge.sources import lines
from weighbridge.sources.snapshot import RawSnapshot, as_json_lines
from weighbridge.sources.stage import Stage
from weighbridge.sources.tables import TABLE_SCHEMAS
from weighbridge.specs import curate

RECORDS = [make_spec(model=f"M{n}", year=str(2022 - n % 8)) for n in range(2_000)]


@pytest.fixture
def specs_dir(tmp_path):
    """Create a data directory whose raw records are all read by a single task."""
    (tmp_path / "raw_specs.parquet").mkdir()
    write_parquet(tmp_path / "raw_specs.parquet" / "all.parquet", RECORDS)
    return str(tmp_path)


def get_input_files(df):
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def read_compressed_records(df):
    """Return the records in each input file of `df`, asserting an overall compression ratio above 4."""
    compressed = [path.read_bytes() for path in get_input_files(df)]
    decompressed = list(map(gzip.decompress, compressed))
    assert 4 * sum(map(len, compressed)) < sum(map(len, decompressed))
    return [list(map(json.loads, text.splitlines())) for text in decompressed]


def test_each_snapshot_pass_writes_compressed_files_within_line_limit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(lines, "LINES_PER_FILE", 500)
    snapshot = RawSnapshot(folder)
    df = create_df(spark, RECORDS).coalesce(1)
    snapshot.replace(as_json_lines(df))
    snapshot.add_pass(as_json_lines(df))
    assert list(map(len, read_compressed_records(snapshot.read()))) == [500] * 8
    assert collect_multiset(snapshot.read()) == collect_multiset(df.union(df))


def test_write_even_sorted_respects_per_task_byte_limit(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "SORTED_BYTES_PER_TASK", 50_000)
    df = spark.range(0, 1_003, 1, 37).withColumn("text", lit("x" * 984))
    layout.write_even_sorted(df, folder / "rows", ["id"])
    ids_by_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in tmp_path.glob("rows/*.parquet")
    ]
    assert len(ids_by_file) == 21 and set(map(len, ids_by_file)) == {47, 48}
    assert all(ids == sorted(ids) for ids in ids_by_file) and sorted(
        sum(ids_by_file, [])
    ) == list(range(1_003))


@pytest.fixture
def short_runs(monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_RUN", 500)
    monkeypatch.setattr(storage, "STORED_BYTES_PER_RUN", 20_000)


def assert_sorted_in_short_runs(paths):
    years_by_file = [pq.read_table(path)["year"].to_pylist() for path in paths]
    assert [len(years) for years in years_by_file if years] == [500] * 4
    assert all(years == sorted(years) for years in years_by_file)


def test_target_table_sorts_large_partition_in_runs(spark, specs_dir, short_runs):
    assert_sorted_in_short_runs(get_input_files(queries.ensure_table(spark, specs_dir)))


def test_quarantine_load_sorts_large_partition_in_runs(spark, specs_dir, short_runs):
    assert_sorted_in_short_runs(
        get_input_files(queries.quarantine_load(spark, specs_dir))
    )


def test_sorted_runs_respect_row_limit_regardless_of_compression(
    spark, specs_dir, monkeypatch
):
    monkeypatch.setattr(storage, "ROWS_PER_RUN", 50)
    loaded_df = queries.quarantine_load(spark, specs_dir)
    years_by_file = [
        pq.read_table(path)["year"].to_pylist() for path in get_input_files(loaded_df)
    ]
    assert [len(years) for years in years_by_file if years] == [50] * 40
    assert all(years == sorted(years) for years in years_by_file)
    assert collect_multiset(loaded_df, "model") == {
        record["model"]: 1 for record in RECORDS
    }


def test_merge_does_not_shuffle_unchanged_rows(spark, folder):
    target = bucketed_spec_table(folder / "target", KEY_COLUMNS)
    target.replace(curate(create_df(spark, RECORDS)))
    updates = [
        RECORDS[n] | {"delivery_id": n, "total_weight": "99 kg"} for n in range(50)
    ]
    feed_df = create_df(spark, updates, TABLE_SCHEMAS["spec_feed"])
    quarantine = Stage(folder / "quarantine", FEED_QUARANTINE_SCHEMA)
    assert (
        count_shuffled_rows(spark, lambda: merge_feed(feed_df, target, quarantine))
        < 1_000
    )
    assert collect_multiset(target.read(), "total_weight_kg") == {180: 1_950, 99: 50}


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_merge_replaces_only_specified_keys(spark, folder, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = spark.range(70_000).select(
        nullif("id", lit(0)).alias("id"), lit(0).alias("load")
    )
    table = BucketedTable(folder, df.schema, ("id",), ("id",), n_buckets=1)
    table.replace(df)
    keys_df = df.filter("id % 7 = 0 OR id IS NULL").select("id")
    table.replace_groups(keys_df.dropna().withColumn("load", lit(1)), keys_df)
    expected = {(n, int(n % 7 == 0)): 1 for n in range(1, 70_000)}
    assert collect_multiset(table.read()) == expected | {(None, 0): 1}


def test_repeated_merges_do_not_accumulate_small_files(spark, folder):
    table = BucketedTable(folder, spark.range(0).schema, ("id",), n_buckets=1)
    for n in range(6):
        table.replace_groups(spark.range(n, n + 1), spark.range(n, n + 1))
    assert collect_multiset(table.read(), "id") == dict.fromkeys(range(6), 1)
    assert len(table.read().inputFiles()) <= 4


def test_facts_load_without_shuffle_and_read_with_one_sort_merge_join(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    records = [make_spec(model=f"M{n % 5}", cooling=f"C{n % 3}") for n in range(2_000)]
    star = StarSchema.under(folder)
    curated_df = curate(create_df(spark, records))
    assert count_shuffled_rows(spark, lambda: star.load(curated_df, load_no=1)) < 1_000
    facts_df = star.read()
    assert get_physical_plan(facts_df).count("SortMergeJoin") == 1
    assert collect_multiset(facts_df.drop("load_no", *DIMENSIONS)) == collect_multiset(
        curated_df
    )


def test_dimension_members_get_unique_ids_on_hash_collision(spark, folder, monkeypatch):
    monkeypatch.setattr(Dimension, "_hashed_id", property(lambda _: lit(2**52)))
    star = StarSchema.under(folder)
    star.load(curate(create_df(spark, RECORDS[10:30])), load_no=1)
    initial_members = collect_multiset(star.read(), "model", "model_id")
    star.load(curate(create_df(spark, RECORDS[:40])), load_no=2)
    members = collect_multiset(star.read(), "model", "model_id")
    assert len(members) == len(set(dict(members.keys()).values())) == 40
    assert len(initial_members) == 20 and all(
        members[member] == 2 for member in initial_members
    )


@pytest.fixture
def uneven_files_dir(tmp_path):
    """Create a data directory with eight large documents and hundreds of small ones."""
    large_json = json.dumps([make_spec(frame="x" * 1_000_000)])
    small_json = "[]"
    files = [
        {"file_id": n, "content": large_json if n < 8 else small_json}
        for n in range(264)
    ]
    write_parquet(
        tmp_path / "snapshot_files.parquet", files, TABLE_SCHEMAS["snapshot_files"]
    )
    return str(tmp_path)


def assert_large_documents_are_distributed(large_documents_df):
    rows_per_task = collect_multiset(
        large_documents_df.withColumn("task", spark_partition_id()), "task"
    )
    assert rows_per_task.total() == 8 and max(rows_per_task.values()) <= 2


def test_json_array_scan_distributes_large_documents(spark, uneven_files_dir):
    assert_large_documents_are_distributed(
        queries.json_array_scan(spark, uneven_files_dir)
    )


@pytest.fixture
def parsed(monkeypatch):
    """Capture a DataFrame of the large documents passed to each `document_contents` call."""
    captured_dfs = []
    original_parse = transform.document_contents

    def parse_spy(documents, elements):
        captured_dfs.append(documents.filter(length("content") > 1_000))
        return original_parse(documents, elements)

    monkeypatch.setattr(transform, "document_contents", parse_spy)
    return captured_dfs


def test_open_schema_load_distributes_large_documents(spark, uneven_files_dir, parsed):
    queries.open_schema_load(spark, uneven_files_dir)
    assert_large_documents_are_distributed(*parsed)


def test_transform_distributes_large_documents(spark, uneven_files_dir, parsed):
    assert queries.transform_snapshot(spark, uneven_files_dir).count() == 8
    assert_large_documents_are_distributed(*parsed)


def test_refresh_from_files_distributes_large_documents(
    folder, uneven_files_dir, parsed
):
    locations = refresh.Locations.under(folder / "home")
    table_name = storage.generate_unique_name("motorcycles")
    queries._restore_documents(uneven_files_dir, locations.snapshot)
    run = Run(1, "nightly", "first")
    assert (
        refresh.refresh_from_files(locations.snapshot, locations, table_name, run) == 8
    )
    assert_large_documents_are_distributed(*parsed)


def test_encoded_records_are_stored_compressed(spark, specs_dir):
    assert read_compressed_records(queries.json_encode(spark, specs_dir)) == [RECORDS]


def test_json_lines_stage_is_stored_compressed(spark, specs_dir):
    curated = [
        record | {"year": int(record["year"]), "total_weight_kg": 180}
        for record in RECORDS
    ]
    assert read_compressed_records(queries.stage_write(spark, specs_dir)) == [curated]


def test_raw_snapshot_is_stored_compressed(spark, specs_dir):
    assert read_compressed_records(queries.raw_snapshot_write(spark, specs_dir)) == [
        RECORDS
    ]
