"""NumPy k-d tree routines that each task of the nearest neighbour search runs locally."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LEAF_SIZE = 64


@dataclass(frozen=True)
class Points:
    """Point coordinates, one row per point, with an integer group ID for each."""

    coordinates: np.ndarray
    groups: np.ndarray


def _split_at_median(
    coordinates: np.ndarray,
) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Return the widest axis, its median, and the row indices of the lower and upper halves."""
    axis = int(np.ptp(coordinates, axis=0).argmax())
    middle = len(coordinates) // 2
    order = np.argpartition(coordinates[:, axis], middle)
    return axis, coordinates[order[middle], axis], order[:middle], order[middle:]


def find_k_nearest(
    queries: Points, candidates: Points, k: int, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's `k` nearest candidates from other groups, strictly within its radius.

    Returns their distances in ascending order and their row indices. Results with fewer than `k`
    neighbours are padded with the radius as the distance and -1 as the index.
    """
    distances = np.repeat(radii[:, None], k, axis=1)
    indices = np.full(distances.shape, -1)

    def search(query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        node_coords = candidates.coordinates[candidate_idx]
        groups = candidates.groups[candidate_idx]
        coords = queries.coordinates[query_idx]
        box_dist = np.linalg.norm(
            coords - np.clip(coords, node_coords.min(axis=0), node_coords.max(axis=0)),
            axis=1,
        )
        can_improve = box_dist < distances[query_idx, -1]
        if groups.min() == groups.max():
            can_improve &= queries.groups[query_idx] != groups[0]
        query_idx = query_idx[can_improve]
        coords = coords[can_improve]
        if not len(query_idx):
            return
        if len(candidate_idx) > _LEAF_SIZE:
            axis, median, lower, upper = _split_at_median(node_coords)
            # Search each query's own half first to tighten its pruning bound for the other half.
            in_lower = coords[:, axis] < median
            search(query_idx[in_lower], candidate_idx[lower])
            search(query_idx, candidate_idx[upper])
            search(query_idx[~in_lower], candidate_idx[lower])
            return
        pairwise_dist = np.linalg.norm(coords[:, None] - node_coords[None], axis=2)
        pairwise_dist[queries.groups[query_idx, None] == groups[None]] = np.inf
        merged_dist = np.hstack([distances[query_idx], pairwise_dist])
        merged_idx = np.hstack(
            [indices[query_idx], np.broadcast_to(candidate_idx, pairwise_dist.shape)]
        )
        top_k = np.argsort(merged_dist, axis=1, kind="stable")[:, :k]
        distances[query_idx] = np.take_along_axis(merged_dist, top_k, axis=1)
        indices[query_idx] = np.take_along_axis(merged_idx, top_k, axis=1)

    if len(candidates.groups):
        search(np.arange(len(radii)), np.arange(len(candidates.groups)))
    return distances, indices


@dataclass(frozen=True)
class Tiling:
    """A k-d tree of `depth` splits. Region 1 is the root; region r splits into 2r and 2r + 1.

    The tiles are the leaf regions, numbered from 2 ** depth.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def balanced_on(cls, sample: np.ndarray, depth: int) -> Tiling:
        """Build a tiling that splits `sample` evenly. Requires at least one point per tile."""
        axes = np.zeros(2**depth, dtype=int)
        cuts = np.zeros(2**depth)
        region_points = {1: sample}
        for region in range(1, 2**depth):
            points = region_points.pop(region)
            axes[region], cuts[region], lower, upper = _split_at_median(points)
            region_points[2 * region], region_points[2 * region + 1] = (
                points[lower],
                points[upper],
            )
        return cls(depth, axes, cuts)

    def home_tiles(self, coordinates: np.ndarray) -> np.ndarray:
        rows = np.arange(len(coordinates))
        regions = np.ones(len(coordinates), dtype=int)
        for _ in range(self.depth):
            regions = 2 * regions + (
                coordinates[rows, self.axes[regions]] >= self.cuts[regions]
            )
        return regions

    def group_ranges(
        self, tiles: np.ndarray, min_group: np.ndarray, max_group: np.ndarray
    ) -> np.ndarray:
        """Compute the min and max group ID of every region from those of the non-empty tiles."""
        int64_info = np.iinfo(np.int64)
        ranges = np.tile([int64_info.max, int64_info.min], (2 ** (self.depth + 1), 1))
        ranges[tiles] = np.column_stack([min_group, max_group])
        for region in range(2**self.depth - 1, 0, -1):
            child_ranges = ranges[2 * region : 2 * region + 2]
            ranges[region] = child_ranges[:, 0].min(), child_ranges[:, 1].max()
        return ranges

    def tiles_in_reach(
        self, queries: Points, radii: np.ndarray, group_ranges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query's row index with every tile in its radius that contains another group."""
        rows = np.arange(len(radii))
        regions = np.ones(len(radii), dtype=int)
        # Per-axis offset of the query from the region; zero when within its bounds.
        gaps = np.zeros_like(queries.coordinates)
        for _ in range(self.depth):
            axes = self.axes[regions]
            offsets = queries.coordinates[rows, axes] - self.cuts[regions]
            near_child = 2 * regions + (offsets >= 0)
            far_child = 2 * regions + (offsets < 0)
            far_gaps = gaps.copy()
            far_gaps[np.arange(len(rows)), axes] = offsets
            far_in_radius = np.linalg.norm(far_gaps, axis=1) <= radii[rows]

            rows = np.concatenate([rows, rows[far_in_radius]])
            regions = np.concatenate([near_child, far_child[far_in_radius]])
            gaps = np.concatenate([gaps, far_gaps[far_in_radius]])
            min_group, max_group = group_ranges[regions].T
            has_other_group = (min_group < queries.groups[rows]) | (
                max_group > queries.groups[rows]
            )
            rows = rows[has_other_group]
            regions = regions[has_other_group]
            gaps = gaps[has_other_group]
        return rows, regions
