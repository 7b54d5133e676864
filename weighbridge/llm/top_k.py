"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. For each
(block, shard) pair, an inverted index is built over the shard. Each query accumulates the weighted
postings of its terms into a dense score array and selects the shard's top k. The per-shard results
are then merged into a global ranking.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from weighbridge.llm.workers import lengths_to_offsets, configure_workers
from weighbridge.operators.joins import first_per_group, top_n_per_group
from weighbridge.storage import materialize

POSTINGS_PER_TASK = 1_000_000


def quantise_to_sparse(vector: Column, scale: int) -> Column:
    """Convert a dense vector to a sparse map from index to floor(`scale` * component).

    Returns null if the vector is null or contains a null or non-finite component.
    """
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    entries = transform(vector, lambda x, i: struct(i, floor(x.cast("double") * scale)))
    return when(is_finite, map_from_entries(entries))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    postings_per_task: int = POSTINGS_PER_TASK,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` top candidates per query.

    Both inputs have an integer `vec_id` and `weights`, a map from integer terms to integer weights;
    other columns are ignored. Every candidate except the one with the query's id is ranked, scoring
    0 if it shares no terms. Ties go to the smaller id. Rows with a null id or map are dropped, null
    weights count as 0, and rows are deduplicated by id. Raises an error if a score could overflow
    64 bits. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    configure_workers(spark)
    queries = _prepare_sparse_vectors(queries)
    candidates = _prepare_sparse_vectors(candidates)
    n_blocks = _count_shards(queries, postings_per_task)
    n_shards = max(
        _count_shards(candidates, postings_per_task),
        spark.sparkContext.defaultParallelism // n_blocks,
    )

    def assign_bucket(n_buckets: int) -> Column:
        return pmod(F.hash("vec_id"), lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    blocks = queries.withColumn("block", assign_bucket(n_blocks)).withColumn(
        "shard", explode_buckets(n_shards)
    )
    shards = candidates.withColumn("block", explode_buckets(n_blocks)).withColumn(
        "shard", assign_bucket(n_shards)
    )
    shard_top_k = (
        blocks.groupBy("block", "shard")
        .cogroup(shards.groupBy("block", "shard"))
        .applyInArrow(
            partial(_search_shard, k=k), "query_id long, vec_id long, score long"
        )
    )
    ranked = top_n_per_group(
        shard_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_sparse_vectors(df: DataFrame) -> DataFrame:
    nonzero_weights = map_filter("weights", lambda _, weight: weight != 0)
    vectors = df.select(
        col("vec_id").cast("long"),
        map_keys(nonzero_weights).alias("terms"),
        map_values(nonzero_weights).cast("array<long>").alias("weights"),
    )
    return materialize(
        first_per_group(vectors.dropna(), ["vec_id"], ["terms", "weights"])
    )


def _count_shards(vectors: DataFrame, postings_per_task: int) -> int:
    n_postings = vectors.agg(F.sum(size("terms") + 1)).first()[0] or 1
    return math.ceil(n_postings / postings_per_task)


class _InvertedIndex:
    """Maps each term in a shard to its posting list of row indices and weights."""

    def __init__(self, shard: pa.Table) -> None:
        terms, weights, offsets = _to_csr_arrays(shard)
        order = np.argsort(terms, kind="stable")
        self.n_rows = shard.num_rows
        self.terms = terms[order]
        self.weights = weights[order]
        self.places = np.repeat(np.arange(self.n_rows), np.diff(offsets))[order]
        self.heaviest = np.abs(weights.astype(float)).max(initial=0)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        if np.abs(weights.astype(float)).sum() * self.heaviest >= 2**63:
            raise OverflowError("The weights are too large for 64-bit scores.")
        scores = np.zeros(self.n_rows, np.int64)
        starts, stops = (
            self.terms.searchsorted(terms, side) for side in ("left", "right")
        )
        for weight, start, stop in zip(
            weights.tolist(), starts.tolist(), stops.tolist()
        ):
            np.add.at(
                scores, self.places[start:stop], weight * self.weights[start:stop]
            )
        return scores


def _to_csr_arrays(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    return (
        terms,
        weights,
        lengths_to_offsets(pc.list_value_length(vectors["terms"]).to_numpy()),
    )


def _search_shard(queries: pa.Table, shard: pa.Table, *, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    index = _InvertedIndex(shard)
    terms, weights, offsets = _to_csr_arrays(queries)
    results = [np.empty((3, 0), np.int64)]
    for query_id, start, stop in zip(
        queries["vec_id"].to_numpy(), offsets, offsets[1:]
    ):
        is_candidate = vec_ids != query_id
        scores = index.scores(terms[start:stop], weights[start:stop])[is_candidate]
        top_k = _top_k_indices(scores, k)
        results.append(
            np.stack(
                [
                    np.full(len(top_k), query_id),
                    vec_ids[is_candidate][top_k],
                    scores[top_k],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores in linear time. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]
