"""Find near-duplicate vectors with an exact subspace pigeonhole join.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. After
rotating them and splitting them into m blocks, such a pair is within 1/m of that bound in at least
one block. Each block is therefore range-joined independently, using a grid and then a sweep, and
candidate pairs are verified on the full vectors. Only the first matching block counts a pair, so
the union needs no shuffle, and tasks emit link counts and spanning trees instead of pairs.

Labels with only a few tiles of vectors skip the grid, and their vectors are sent once for all
blocks. Lower thresholds make grid pruning less effective. At 0.93 the work per label is still
almost quadratic in its size, although no task ever receives more than two tiles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegerType, LongType

from weighbridge.llm.groups import with_group_representatives
from weighbridge.llm.workers import configure_workers
from weighbridge.operators.components import union_find
from weighbridge.operators.joins import (
    first_per_group,
    shuffle_join,
    join_skewed,
    broadcast_join_if_small,
)
from weighbridge.schema import prepend_fields
from weighbridge.storage import materialize, temporary_steps

MIN_COSINE = 0.93
VECTORS_PER_TILE = 8_192

# Rotated coordinates are integers at this scale, so distances are identical on every machine.
_SCALE = 2**16
_VECTORS_PER_CELL = 512
_MIN_TILES_FOR_GRID, _MAX_GRID_AXES = 4, 6
_ALL_BLOCKS = -1
_PROBES_PER_BATCH = 128


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    group_column: str = "label",
    block_width: int = 8,
    vectors_per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Two vectors are linked if they have the same length and `group_column` value, and their
    double-precision cosine similarity is at least `min_cosine`. Each connected component is
    identified by its smallest id, which is the vector kept. A vector has no links if it is null,
    empty or zero, contains a null or non-finite element, or has a null in `group_column`. Rows
    with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    Empty input returns no rows.
    """
    configure_workers(vectors_df.sparkSession)
    subspaces = _Subspaces(min_cosine, block_width)
    input_df = vectors_df.select(
        col("vec_id").cast("long"), col(group_column).alias("label"), "embedding"
    )
    content_columns = ["label", "embedding"]
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return subspaces.join(tile)

    with temporary_steps() as keep_result:
        deduplicated_df = materialize(
            first_per_group(
                input_df.dropna(subset="vec_id"), ["vec_id"], content_columns
            )
        )
        nodes_df = materialize(
            deduplicated_df.filter(is_valid)
            .groupBy(*content_columns)
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        matches_df = materialize(
            _assign_tiles(nodes_df, subspaces, vectors_per_tile)
            .groupBy("label", "length", "block", "cell", "tiles")
            .applyInArrow(join_tile, "node long, root long, n_links long")
        )
        edges_df = matches_df.select(col("node").alias("a"), col("root").alias("b"))
        groups_df = with_group_representatives(
            nodes_df.withColumn("first", col("node")), edges_df
        )
        degrees_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        node_results_df = shuffle_join(groups_df, degrees_df, ["node"], "left")

        n_links = coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))
        component_id = coalesce("keeper", "vec_id")
        return keep_result(
            join_skewed(
                deduplicated_df, node_results_df, content_columns, "left"
            ).select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                (col("vec_id") == component_id).alias("kept"),
            )
        )


def _assign_tiles(
    nodes_df: DataFrame, subspaces: _Subspaces, vectors_per_tile: int
) -> DataFrame:
    """Replicate each vector to the join tasks that need it.

    Each cell joins its own vectors (residents) with its probes: the residents plus vectors
    replicated from neighbouring cells. Both sides are split into tiles, and each task receives one
    tile per side, regardless of cell skew.
    """
    space_keys = ["label", "length"]
    cell_keys = ["label", "length", "block", "cell"]
    points_df = nodes_df.withColumn("length", size("embedding"))
    # Each additional grid axis spreads the vectors over about four times as many cells.
    target_axes = greatest(floor(log(4.0, count("*") / _VECTORS_PER_CELL)), lit(1))
    n_axes = when(
        count("*") >= _MIN_TILES_FOR_GRID * vectors_per_tile, target_axes
    ).otherwise(0)
    points_df = broadcast_join_if_small(
        points_df,
        points_df.groupBy(*space_keys).agg(n_axes.alias("n_axes")),
        space_keys,
    )
    schema = prepend_fields(
        points_df.schema, block=IntegerType(), cell=LongType(), home=BooleanType()
    )
    assigned_df = points_df.mapInArrow(subspaces.place, schema)
    tile_counts_df = assigned_df.groupBy(*cell_keys).agg(
        ceil(count_if("home") / vectors_per_tile).alias("n_resident_tiles"),
        ceil(count("*") / vectors_per_tile).alias("n_probe_tiles"),
    )

    def tile_ids(count_column: str) -> Column:
        return sequence(lit(0), col(count_column) - 1)

    resident_tile = pmod(xxhash64("node"), "n_resident_tiles")
    probe_tile = pmod(xxhash64("node"), "n_probe_tiles")
    probe_pairs = transform(
        tile_ids("n_resident_tiles"), lambda tile_id: array(tile_id, probe_tile)
    )
    resident_pairs = transform(
        tile_ids("n_probe_tiles"), lambda tile_id: array(resident_tile, tile_id)
    )
    tile_pairs = when(col("home"), array_union(probe_pairs, resident_pairs)).otherwise(
        probe_pairs
    )
    return (
        broadcast_join_if_small(
            assigned_df, tile_counts_df.filter("n_resident_tiles > 0"), cell_keys
        )
        .withColumn("tiles", explode(tile_pairs))
        .withColumn("is_resident", col("home") & (col("tiles")[0] == resident_tile))
        .withColumn("is_probe", col("tiles")[1] == probe_tile)
        .drop("n_axes", "n_resident_tiles", "n_probe_tiles")
    )


@dataclass(frozen=True)
class _Subspaces:
    min_cosine: float
    width: int

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1 or self.width.bit_count() != 1:
            raise ValueError(
                "Give a cosine from -1 to 1, and a power of two as the block width."
            )

    def budget(self, length: int) -> float:
        """Return the per-block squared distance threshold, with a margin for rounding error."""
        return (
            self.width
            * (_SCALE * math.sqrt(2 - 2 * self.min_cosine) + length**0.5 + 1) ** 2
        )

    def blocks(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Quantise and rotate unit vectors into an array indexed by block, vector and axis."""
        rotated = np.rint(unit_vectors * _SCALE) @ _hadamard_rotation(
            unit_vectors.shape[1], self.width
        )
        return rotated.reshape(len(unit_vectors), -1, self.width).swapaxes(0, 1)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each vector to its home grid cell and to later neighbours in range, per block."""
        for batch in batches:
            shapes = np.stack([batch["length"], batch["n_axes"]], axis=1)
            for length, n_axes in np.unique(shapes, axis=0).tolist():
                rows = batch.filter((shapes == (length, n_axes)).all(axis=1))
                column_names = ["block", "cell", "home", *rows.schema.names]
                for block, is_home, row_mask, cells in self._places(
                    rows, length, n_axes
                ):
                    cell_columns = (
                        np.full(len(cells), block, np.int32),
                        cells,
                        np.full(len(cells), is_home),
                    )
                    yield pa.record_batch(
                        [*cell_columns, *rows.filter(row_mask).columns], column_names
                    )

    def _places(
        self, rows: pa.RecordBatch, length: int, n_axes: int
    ) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
        if not n_axes:
            yield _ALL_BLOCKS, True, np.ones(len(rows), bool), np.zeros(
                len(rows), np.int64
            )
            return
        axes = slice(min(n_axes, _MAX_GRID_AXES))
        for block, points in enumerate(
            self.blocks(_l2_normalise(_to_scaled_matrix(rows)))
        ):
            for assignment in _assign_grid_cells(
                points[:, axes], self.budget(length), length
            ):
                yield block, *assignment

    def join(self, tile: pa.Table) -> pa.Table:
        """Return the link count and union-find root of each vector with links in this task."""
        node_ids, copies, is_home = (
            tile[name].to_numpy() for name in ("node", "copies", "home")
        )
        vectors = _to_scaled_matrix(tile)
        tile_block = tile["block"][0].as_py()
        blocks = self.blocks(_l2_normalise(vectors))
        max_sq_distance = self.budget(vectors.shape[1])
        sq_norms = (vectors * vectors).sum(axis=1)
        n_links = np.zeros(len(node_ids), np.int64)
        roots = np.arange(len(node_ids))
        join_sides = [
            np.flatnonzero(tile[side].to_numpy())
            for side in ("is_probe", "is_resident")
        ]
        candidates = (
            (block, *matches)
            for block in (
                range(len(blocks)) if tile_block == _ALL_BLOCKS else [tile_block]
            )
            for matches in _range_join(blocks[block], *join_sides, max_sq_distance)
        )
        for block, left, right, pair_mask in candidates:
            # Deduplicate pairs that share a home cell: they appear twice, once with each as probe.
            pair_mask &= ~is_home[left, None] | (node_ids[left, None] < node_ids[right])
            dot_products = vectors[left] @ vectors[right].T
            pair_mask &= (
                dot_products / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
                >= self.min_cosine
            )
            left, right, pair_mask = _drop_empty_rows_and_columns(
                left, right, pair_mask
            )
            for earlier_block in blocks[:block]:
                pair_mask &= ~_within_distance(
                    earlier_block[left], earlier_block[right], max_sq_distance
                )
            n_links[left] += pair_mask @ copies[right]
            n_links[right] += copies[left] @ pair_mask
            left_idx, right_idx = np.nonzero(pair_mask)
            roots = union_find(roots, left[left_idx], right[right_idx])
        return pa.table(
            {"node": node_ids, "root": node_ids[roots], "n_links": n_links}
        ).filter(n_links > 0)


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    values = np.asarray(pc.list_flatten(rows["embedding"]), float).reshape(
        rows.num_rows, -1
    )
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


@lru_cache(maxsize=2)
def _hadamard_rotation(length: int, min_length: int) -> np.ndarray:
    """Return Hadamard matrix rows with random signs: a rotation scaled by sqrt(matrix width)."""
    hadamard = np.ones((1, 1))
    while len(hadamard) < max(length, min_length):
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    return np.random.RandomState(0).choice([-1, 1], (length, 1)) * hadamard[:length]


def _assign_grid_cells(
    points: np.ndarray, max_sq_distance: float, length: int
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Yield (is_home, point mask, cell ids) for the home cell and each later neighbouring cell.

    Cell ids are encoded with one byte per axis.
    """
    cell_size = math.ceil(
        max(math.sqrt(max_sq_distance), _SCALE * math.sqrt(length) / 100)
    )
    cells, local_coords = np.divmod(points.astype(np.int64), cell_size)
    n_axes = points.shape[1]
    for offset in itertools.product((-1, 0, 1), repeat=n_axes):
        if offset >= (0,) * n_axes:
            axis_distances = np.choose(
                np.add(offset, 1), [local_coords, 0, cell_size - local_coords]
            )
            in_range = (axis_distances * axis_distances).sum(axis=1) <= max_sq_distance
            yield not any(offset), in_range, (
                cells[in_range] + offset + 128
            ) @ 256 ** np.arange(n_axes)


def _range_join(
    points: np.ndarray,
    probes: np.ndarray,
    residents: np.ndarray,
    max_sq_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sweep the last axis, yielding probe indices, resident indices and an in-range pair mask."""
    coords = points[:, -1]
    radius = math.sqrt(max_sq_distance) + 1
    probes, residents = (side[np.argsort(coords[side])] for side in (probes, residents))
    resident_coords = coords[residents]
    for start in range(0, len(probes), _PROBES_PER_BATCH):
        probe_batch = probes[start : start + _PROBES_PER_BATCH]
        candidates = residents[
            slice(
                *resident_coords.searchsorted(
                    coords[probe_batch[[0, -1]]] + [-radius, radius]
                )
            )
        ]
        yield _drop_empty_rows_and_columns(
            probe_batch,
            candidates,
            _within_distance(points[probe_batch], points[candidates], max_sq_distance),
        )


def _within_distance(
    left: np.ndarray, right: np.ndarray, max_sq_distance: float
) -> np.ndarray:
    distances = -2 * left @ right.T
    distances += (right * right).sum(axis=1)
    return distances <= math.floor(max_sq_distance) - (left * left).sum(
        axis=1, keepdims=True
    )


def _drop_empty_rows_and_columns(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the all-false rows and columns of `pair_mask` and their `left` and `right` entries."""
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return left[row_mask], right[column_mask], pair_mask[np.ix_(row_mask, column_mask)]
