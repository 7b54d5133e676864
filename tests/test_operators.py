"""Test distributed operators against brute force, using low thresholds to force large-data paths."""

import math
import random
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    collect_multiset,
    collect_dicts,
    get_physical_plan,
    make_spec,
    write_parquet,
)
from weighbridge import storage
from weighbridge.operators import joins, neighbours
from weighbridge.operators.clipping import sigma_clip
from weighbridge.operators.components import connected_components
from weighbridge.operators.joins import (
    HotKeys,
    MaterializedTable,
    broadcast_join_if_small,
)
from weighbridge.operators.neighbours import find_cross_group_neighbours
from weighbridge.operators.quantiles import exact_quantiles
from weighbridge.reports.queries import clipped_weight_limits


def table(spark, rows, *columns):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )


def create_key_value_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    return table(spark, rows, "key", "value")


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return 900 rows (a third with key 0) and a lookup, with auto-broadcast and AQE disabled."""
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 9 > 1 THEN id END AS key"
    lookup_df = session.range(0, 600, 2).selectExpr("id AS key", "-id AS found")
    return session.range(900).selectExpr("id", key_expr), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_join_matches_plain_join_without_partition_skew(skewed, how):
    df, lookup_df = skewed
    joined_df = HotKeys.of(df, ["key"]).join(df, lookup_df, how)
    assert collect_multiset(joined_df) == collect_multiset(
        df.join(lookup_df, "key", how)
    )
    assert max(collect_multiset(joined_df.select(spark_partition_id())).values()) < 150


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_is_salted_when_lookup_rows_exceed_broadcast_limit(
    skewed, monkeypatch, how
):
    df, lookup_df = skewed
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 8)
    df.sparkSession.conf.set("spark.sql.shuffle.partitions", 64)
    joined_df = HotKeys.of(df, ["key"]).join(df, lookup_df, how)
    assert collect_multiset(joined_df) == collect_multiset(
        df.join(lookup_df, "key", how)
    )
    assert max(collect_multiset(joined_df.select(spark_partition_id())).values()) < 150


def test_hot_keys_are_detected_by_absolute_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    df = spark.range(100_000).selectExpr("greatest(id, 49) AS key")
    assert collect_multiset(HotKeys.of(df, ["key"]).split(df)[1], "key") == {49: 50}


def test_lookup_size_is_measured_from_values_not_file_size(spark):
    repeated_text_df = spark.range(1_000).selectExpr(
        "array(repeat('x', 20000)) AS texts"
    )
    assert not MaterializedTable.of(repeated_text_df).is_small
    assert MaterializedTable.of(repeated_text_df.limit(0)).n_bytes == 0


def test_intermediate_results_are_deleted_unless_retained(spark, monkeypatch, tmp_path):
    def fake_scratch_folder(spark, purpose):
        return storage.Folder(spark, str(tmp_path)) / storage.generate_unique_name(
            purpose
        )

    monkeypatch.setattr(storage, "scratch_folder", fake_scratch_folder)
    edges_df = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    with storage.temporary_steps():
        labels_df = connected_components(edges_df, max_edges_per_task=15)
        assert len(list(tmp_path.iterdir())) == 1
        assert list(collect_multiset(labels_df, "component").values()) == [41]
    assert not list(tmp_path.iterdir())


def test_lookup_is_broadcast_only_within_row_limit(skewed, monkeypatch):
    df, lookup_df = skewed
    df = df.filter("key > 0")
    within_limit_df = broadcast_join_if_small(df, lookup_df, ["key"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 299)
    over_limit_df = broadcast_join_if_small(df, lookup_df, ["key"])
    assert "Broadcast" in get_physical_plan(
        within_limit_df
    ) and "Broadcast" not in get_physical_plan(over_limit_df)
    assert collect_multiset(within_limit_df) == collect_multiset(over_limit_df)


def test_quantiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "spread": [rng.uniform(-50, 900) for _ in range(200)],
        "one band": [rng.uniform(100, 100.01) for _ in range(51)] * 2,
        "single": [7.0],
        None: [-0.0, 0.0, 1e-300, 1e300],
    }
    probabilities = {"low": 0.25, "median": 0.5, "top": 1.0}
    actual = collect_dicts(
        exact_quantiles(
            create_key_value_df(spark, groups), ["key"], "value", probabilities
        )
    )
    assert {row["key"]: [row[name] for name in probabilities] for row in actual} == {
        key: pytest.approx(np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    }


WEIGHTS_BY_TYPE = {
    "long tail": [100.0 + n % 7 for n in range(60)]
    + [100.0 * 3**n for n in range(1, 5)],
    "on the edge": [0.1] * 9 + [0.7],
    "all equal": [187.3] * 30,
    "one wild value": [100.0 + n % 7 for n in range(60)] + [1e200],
    "around zero": [-1.5, 0.0, 0.0, 1e-300, 2.5] * 4 + [-1.7e308],
    "": [-5.0],
}


def reference_sigma_clip(values):
    """Sigma-clip using rational arithmetic and return (n_values, n_rounds, n_kept, mean, stddev)."""
    remaining = list(map(Fraction, values))
    for n_rounds in range(len(values)):
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if inliers == remaining:
            return (
                len(values),
                n_rounds,
                len(remaining),
                float(mean),
                math.sqrt(variance),
            )
        remaining = inliers


def test_distributed_sigma_clip_matches_exact_arithmetic(spark):
    df = create_key_value_df(spark, WEIGHTS_BY_TYPE | {None: [1.0]})
    actual = collect_multiset(sigma_clip(df, "key", "value"))
    assert {key: tuple(stats) for key, *stats in actual} == {
        key: pytest.approx(reference_sigma_clip(values))
        for key, values in WEIGHTS_BY_TYPE.items()
    }


def test_clipped_weight_limits_match_exact_arithmetic(spark, tmp_path):
    records = [
        make_spec(type=type_name, total_weight=f"{weight} kg")
        for type_name, weights in WEIGHTS_BY_TYPE.items()
        for weight in [*weights, "NaN"]
    ]
    incomplete_records = [
        make_spec(type=None),
        make_spec(type="unweighed", total_weight=""),
        {},
    ]
    write_parquet(tmp_path / "raw_specs.parquet", records + incomplete_records)

    actual = {
        type_name: stats
        for type_name, *stats in collect_multiset(
            clipped_weight_limits(spark, str(tmp_path))
        )
    }

    assert actual.keys() == WEIGHTS_BY_TYPE.keys()
    for type_name, weights in WEIGHTS_BY_TYPE.items():
        *counts, mean, stddev = reference_sigma_clip(weights)
        assert actual[type_name] == pytest.approx(
            [*counts, mean, mean - 3 * stddev, mean + 3 * stddev]
        )


@pytest.mark.parametrize("max_edges_per_task", [60, 10_000])
def test_connected_components_handles_long_chains_and_large_star_graphs(
    spark, monkeypatch, max_edges_per_task
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    chain = random.Random(0).sample(range(120), 120)
    star = range(200, 300)
    edges = [
        *zip(chain, chain[1:]),
        *((200, node) for node in star),
        (400, 401),
        (401, 400),
    ]
    labels_df = connected_components(
        table(spark, [*edges, (500, 500)], "a", "b"), max_edges_per_task
    )
    nodes_by_component = defaultdict(list)
    for row in collect_dicts(labels_df):
        nodes_by_component[row["component"]].append(row["node"])
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        list(star),
        [400, 401],
    ]


def test_skewed_tile_is_sharded_across_tasks(spark):
    skewed_tile_df = spark.range(2_000).selectExpr(
        "array(double(id)) AS point", "0 AS group", "0 AS tile"
    )
    for sharded_df in neighbours._shard_skewed_tiles(
        skewed_tile_df.limit(500), skewed_tile_df, rows_per_task=100
    ):
        task_sizes = collect_multiset(sharded_df, "shard", "part")
        assert len(task_sizes) == 5 * 20 and max(task_sizes.values()) < 150


@pytest.mark.parametrize("max_depth", [0, 14])
def test_neighbours_are_exact_across_tiles_and_shards(spark, monkeypatch, max_depth):
    monkeypatch.setattr(neighbours, "_MAX_DEPTH", max_depth)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    rng = random.Random(0)
    uniform_points = [
        (rng.randrange(9), [rng.random(), rng.random()]) for _ in range(300)
    ]
    duplicate_points = [(rng.choice([0, 0, 0, 1, 2]), [0.5, 0.5]) for _ in range(200)]
    isolated_cluster = [(3, [50 + rng.random(), 50.0]) for _ in range(100)]
    items = dict(enumerate(uniform_points + duplicate_points + isolated_cluster))
    df = table(
        spark, [(item, *rest) for item, rest in items.items()], "item", "group", "point"
    )

    actual = defaultdict(dict)
    for row in collect_dicts(
        find_cross_group_neighbours(df, 3, points_per_tile=128, visits_per_task=60)
    ):
        actual[row["item"]][row["rank_no"]] = row

    for item, (group, point) in items.items():
        distances = {
            other: math.dist(point, other_point)
            for other, (other_group, other_point) in items.items()
            if other_group != group
        }
        ranked = [actual[item][rank_no] for rank_no in (1, 2, 3)]
        assert len({row["other"] for row in actual[item].values()}) == 3
        expected_distances = pytest.approx(sorted(distances.values())[:3])
        assert [row["distance"] for row in ranked] == expected_distances
        assert [distances[row["other"]] for row in ranked] == expected_distances
