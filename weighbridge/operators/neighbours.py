"""Exact cross-group k-nearest neighbour search for low-dimensional points.

1. Reduce items with identical coordinates to the few candidates that could appear in a result.
2. Partition the space into balanced tiles using a bounded sample. The sample also gives each item
   a search radius (`reach`): its true neighbours are no farther than its neighbours in the sample.
3. Route each item as a query to the few tiles within its radius and search them. Shard any tile
   with too many candidates or queries for one task.
4. Aggregate the matches per point and join them back to all items.

The sample only affects how the work is partitioned, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType

from weighbridge.operators.joins import (
    MaterializedTable,
    shuffle_join,
    join_skewed,
    top_n_per_group,
)
from weighbridge.operators.kd_tree import Points, Tiling, find_k_nearest
from weighbridge.schema import struct_of
from weighbridge.shipping import ship_package
from weighbridge.storage import materialize

POINTS_PER_TILE = 4_096
QUERIES_PER_TASK = 200_000

# Together these cap the collected and broadcast sample at about a million points.
_MAX_DEPTH = 14
_SAMPLE_PER_TILE = 64


def find_cross_group_neighbours(
    items: DataFrame,
    k: int,
    points_per_tile: int = POINTS_PER_TILE,
    visits_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Find each item's `k` nearest neighbours from other groups, or all if there are fewer.

    `items` has a unique, orderable `item`, a long `group` and an array of finite doubles, `point`.
    The result has `item`, a 1-based `rank_no`, `other` and their Euclidean `distance`.
    """
    ship_package(items.sparkSession)
    items = materialize(items.select("item", "group", "point"))
    candidates = materialize(_select_candidates(items, k))
    n_points = max(candidates.count(), 1)
    tiling, sample = _build_tiling(candidates, n_points, points_per_tile)
    types = {field.name: field.dataType for field in items.schema}

    tiled_candidates = materialize(
        candidates.mapInArrow(
            partial(_add_home_tile, tiling), struct_of(**types, tile=LongType())
        )
    )
    queries = materialize(_build_tile_queries(tiled_candidates, tiling, sample, k))
    match_schema = struct_of(
        point=types["point"],
        distance=DoubleType(),
        other=types["item"],
        group=LongType(),
    )
    sharded_queries, sharded_candidates = _shard_skewed_tiles(
        queries, tiled_candidates, visits_per_task
    )
    matches = (
        sharded_queries.groupBy("tile", "shard", "part")
        .cogroup(sharded_candidates.groupBy("tile", "shard", "part"))
        .applyInArrow(partial(_search_tile, k), match_schema)
    )

    matches_by_point = matches.groupBy("point").agg(
        sort_array(collect_set(struct("distance", "other", "group"))).alias("pool")
    )
    neighbours = F.slice(
        F.filter("pool", lambda other: other["group"] != col("group")), 1, k
    )
    return (
        join_skewed(items, matches_by_point, ["point"])
        .select("item", posexplode(neighbours).alias("place", "found"))
        .select(
            "item", (col("place") + 1).alias("rank_no"), "found.other", "found.distance"
        )
    )


def _select_candidates(items: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` items per group and 2 * `k` in total for each distinct point.

    This leaves any query group up to `k` candidates from other groups, and the dropped items could
    only tie with them. Dropped items reuse the matches of the candidates at the same point.
    """
    per_group = top_n_per_group(items, ["point", "group"], ["item"], k)
    return top_n_per_group(per_group, ["point"], ["item"], 2 * k).drop("rank_no")


def _build_tiling(
    candidates: DataFrame, n_points: int, points_per_tile: int
) -> tuple[Tiling, Points]:
    depth = min(((n_points - 1) // points_per_tile).bit_length(), _MAX_DEPTH)
    fraction = min(_SAMPLE_PER_TILE * 2**depth / n_points, 1.0)
    sample = _to_points(
        candidates.select("point", "group").sample(fraction, seed=0).toArrow()
    )
    depth = min(depth, max(len(sample.groups).bit_length() - 1, 0))
    return Tiling.balanced_on(sample.coordinates, depth), sample


def _build_tile_queries(
    candidates: DataFrame, tiling: Tiling, sample: Points, k: int
) -> DataFrame:
    tile_ranges = (
        candidates.groupBy("tile").agg(F.min("group"), F.max("group")).toArrow()
    )
    group_ranges = tiling.group_ranges(
        *(column.to_numpy() for column in tile_ranges.columns)
    )
    routing_index = candidates.sparkSession.sparkContext.broadcast(
        (tiling, sample, group_ranges)
    )
    # Sort for spatial locality, so that each batch searches only a small part of the sample.
    queries = candidates.sortWithinPartitions("tile").select("point", "group")
    return queries.mapInArrow(
        partial(_route_queries, routing_index, k),
        "point array<double>, group long, reach double, tile long",
    )


def _shard_skewed_tiles(
    queries: DataFrame, candidates: DataFrame, rows_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate both sides to pair each of a tile's query shards with each candidate part."""

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("tile").agg(
            ceil(count("*") / rows_per_task).alias(output_col)
        )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = pmod(xxhash64("point", "group"), salt_col)
        replica_ids = explode(sequence(lit(0), col(replica_col) - 1))
        with_counts = counts.join_to(df, ["tile"])
        return with_counts.withColumn(salt_col, salt).withColumn(
            replica_col, replica_ids
        )

    counts = MaterializedTable.of(
        shuffle_join(
            count_buckets(queries, "shard"), count_buckets(candidates, "part"), ["tile"]
        )
    )
    return salt_and_replicate(queries, "shard", "part"), salt_and_replicate(
        candidates, "part", "shard"
    )


def _to_points(rows: pa.Table | pa.RecordBatch) -> Points:
    values = np.asarray(pc.list_flatten(rows["point"]))
    n_dims = len(values) // max(rows.num_rows, 1)
    return Points(values.reshape(rows.num_rows, n_dims), np.asarray(rows["group"]))


def _add_home_tile(
    tiling: Tiling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "tile", pa.array(tiling.home_tiles(_to_points(batch).coordinates))
        )


def _route_queries(
    guide: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiling, sample, group_ranges = guide.value
    for batch in batches:
        queries = _to_points(batch)
        distances, _ = find_k_nearest(
            queries, sample, k, np.full(batch.num_rows, np.inf)
        )
        # The search radius is exclusive, so extend it just past the k-th neighbour in the sample.
        radii = distances[:, -1] * (1 + 1e-12) + np.finfo(float).tiny
        rows, tiles = tiling.tiles_in_reach(queries, radii, group_ranges)
        routed = batch.take(rows).append_column("reach", pa.array(radii[rows]))
        yield routed.append_column("tile", pa.array(tiles))


def _search_tile(k: int, visitors: pa.Table, hosts: pa.Table) -> pa.Table:
    distances, indices = find_k_nearest(
        _to_points(visitors), _to_points(hosts), k, visitors["reach"].to_numpy()
    )
    is_match = indices >= 0
    neighbours = hosts.take(indices[is_match])
    return pa.table(
        {
            "point": visitors["point"].take(np.nonzero(is_match)[0]),
            "distance": distances[is_match],
            "other": neighbours["item"],
            "group": neighbours["group"],
        }
    )
