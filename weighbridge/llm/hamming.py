"""Link 64-bit fingerprints within a Hamming distance using meet-in-the-middle ball hashing.

For distance d, each fingerprint emits all its variants within ceil(d / 2). Two fingerprints are in
range if and only if one of these variants is also within floor(d / 2) of the other fingerprint.

Variants are sharded by their low bits, so equal variants are co-located. All variants of one
fingerprint for the same shard are shuffled as a single row and expanded afterwards: at distance 3,
its 2,081 variants take 37 rows. Oversized shards are split on additional bits.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, lit

from weighbridge.llm.workers import configure_workers
from weighbridge.operators.components import union_find
from weighbridge.operators.joins import MaterializedTable
from weighbridge.storage import materialize

VARIANTS_PER_SHARD = 4_000_000

_MIN_SHARD_BITS = 8
_MAX_SHARD_BITS = 62
_BITS_PER_SPLIT = 6
_VARIANTS_PER_BATCH = 250_000


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    variants_per_shard: int = VARIANTS_PER_SHARD,
) -> DataFrame:
    """Return edges (`a`, `b`) connecting the distinct `fingerprint`s as all in-range pairs would.

    Each shard emits a spanning forest of its verified pairs, so a dense cluster of similar
    fingerprints produces a few rows per fingerprint rather than one per pair.
    """
    configure_workers(fingerprints_df.sparkSession)
    radius = math.ceil(max_distance / 2)
    n_shards = (
        2
        * fingerprints_df.count()
        * _hamming_ball_size(64, radius)
        // variants_per_shard
    )
    pending_df = fingerprints_df.select(
        "fingerprint", lit(0).cast("long").alias("flips")
    )
    expanded_bits, bits, shard_dfs = 0, max(n_shards.bit_length(), _MIN_SHARD_BITS), []
    while True:
        expanded_df = _expand_bit_flips(pending_df, expanded_bits, bits, radius)
        ball_sizes = lit(
            [
                _hamming_ball_size(64 - bits, radius - n_flipped)
                for n_flipped in range(radius + 1)
            ]
        )
        shard_sizes_df = expanded_df.groupBy("shard").agg(
            F.sum(ball_sizes[bit_count("flips")]).alias("load")
        )
        oversized_shards = MaterializedTable.of(
            shard_sizes_df.filter(col("load") > variants_per_shard)
        )
        if not oversized_shards.n_rows or bits + _BITS_PER_SPLIT > _MAX_SHARD_BITS:
            break
        shard_dfs.append(oversized_shards.join_to(expanded_df, ["shard"], "left_anti"))
        pending_df = materialize(
            oversized_shards.join_to(expanded_df, ["shard"], "left_semi")
        )
        expanded_bits, bits = bits, bits + _BITS_PER_SPLIT

    def find_edges(shard: pa.Table) -> pa.Table:
        return _find_shard_edges(shard, max_distance)

    variants_df = reduce(DataFrame.unionByName, shard_dfs, expanded_df).select(
        "bits", "shard", "fingerprint"
    )
    return variants_df.groupBy("bits", "shard").applyInArrow(
        find_edges, "a long, b long"
    )


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n_flips) for n_flips in range(radius + 1))


@cache
def _bit_flip_masks(start: int, stop: int, n_flips: int) -> np.ndarray:
    """Return every mask with exactly `n_flips` bits set in positions [`start`, `stop`)."""
    combinations = itertools.combinations(
        (1 << bit for bit in range(start, stop)), n_flips
    )
    return np.fromiter(map(sum, combinations), np.uint64)


def _expand_bit_flips(df: DataFrame, start: int, stop: int, radius: int) -> DataFrame:
    """Emit a row for each extension of `flips` in bits [`start`, `stop`) that stays in `radius`."""
    masks = np.concatenate(
        [_bit_flip_masks(start, stop, n_flips) for n_flips in range(radius + 1)]
    )
    n_allowed = lit(
        [
            _hamming_ball_size(stop - start, radius - n_flipped)
            for n_flipped in range(radius + 1)
        ]
    )
    allowed_masks = F.slice(
        lit(masks.astype(np.int64)), 1, n_allowed[bit_count("flips")]
    )
    flips = col("flips").bitwiseOR(col("mask"))
    shard = col("fingerprint").bitwiseXOR(flips).bitwiseAND(2**stop - 1)
    return df.withColumn("mask", explode(allowed_masks)).select(
        "fingerprint",
        flips.alias("flips"),
        lit(stop).alias("bits"),
        shard.alias("shard"),
    )


def _find_shard_edges(rows: pa.Table, max_distance: int) -> pa.Table:
    """Link each variant's sources to its hub: one fingerprint within `max_distance // 2` of it."""
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    iter_variants = partial(
        _generate_variants,
        fingerprints,
        rows["bits"][0].as_py(),
        rows["shard"][0].as_py(),
    )

    source_idx, inner_variants = map(
        np.concatenate, zip(*iter_variants(max_distance // 2))
    )
    join_keys, first_idx = np.unique(inner_variants, return_index=True)
    hubs = source_idx[first_idx]
    # Most variants have no match, and a hash prefilter rejects them much faster than binary search.
    occupied_slots = np.zeros(2**22, bool)
    occupied_slots[_hash_slots(join_keys)] = True

    roots = np.arange(len(fingerprints))
    for source_idx, variants in iter_variants(math.ceil(max_distance / 2)):
        is_candidate = occupied_slots[_hash_slots(variants)]
        source_idx = source_idx[is_candidate]
        variants = variants[is_candidate]
        key_idx = np.minimum(join_keys.searchsorted(variants), len(hubs) - 1)
        is_match = (join_keys[key_idx] == variants) & (hubs[key_idx] != source_idx)
        a, b = np.divmod(
            np.unique((hubs[key_idx] * len(fingerprints) + source_idx)[is_match]),
            len(fingerprints),
        )
        in_range = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        roots = union_find(roots, a[in_range], b[in_range])
    signed = fingerprints.view(np.int64)
    return pa.table({"a": signed, "b": signed[roots]}).filter(signed != signed[roots])


def _generate_variants(
    prints: np.ndarray, bits: int, shard: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (source indices, variants) within `radius` whose low bits equal `shard`."""
    flips = (prints ^ np.uint64(shard)) & np.uint64(2**bits - 1)
    centres = prints ^ flips
    n_flipped = np.bitwise_count(flips)
    for n_flips in range(radius + 1):
        masks = _bit_flip_masks(bits, 64, n_flips)
        eligible_idx = np.flatnonzero(n_flipped <= radius - n_flips)
        for source_idx in np.array_split(
            eligible_idx, len(eligible_idx) * len(masks) // _VARIANTS_PER_BATCH + 1
        ):
            yield np.repeat(source_idx, len(masks)), (
                centres[source_idx, None] ^ masks
            ).ravel()


def _hash_slots(variants: np.ndarray) -> np.ndarray:
    """Return a 22-bit multiplicative hash of each variant."""
    return (variants * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).view(np.int64)
