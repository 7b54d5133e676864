import math

import numpy as np
import pytest

from tests.llm.brute_force import connected_component_ids
from tests.llm.corpus import EMBEDDINGS, create_df, write_tables
from tests.support import assert_matches_sql, collect_multiset
from weighbridge.llm import embedding_dedup, queries
from weighbridge.llm.embedding_dedup import find_near_duplicate_vectors
from weighbridge.llm.expected_sql import VECTOR_GROUPS

EDGE_CASE_VECTORS = [
    *[([1.0, 2.0, 3.0], 1)] * 3,
    ([2e30, 4e30, 6e30], 1),
    ([1.0, 2.0, 3.0], 2),
    ([1.0, 2.0, 3.0, 0.0], 1),
    *[([1.0, 2.0, 3.0], None)] * 2,
    *[([0.0, -0.0, 0.0], 1), (None, 1), ([], 1), ([5.0], 1)] * 2,
    *(
        ([1.0, 2.0, invalid_value], 1)
        for invalid_value in [None, math.nan, math.inf] * 2
    ),
]


def generate_clustered_vectors(dim):
    """Generate near-threshold clusters, a dense cluster, exact duplicates and a long chain."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(41, dim))
    borderline = centroids[rng.integers(40, size=300)] + rng.normal(0, 0.28, (300, dim))
    dense = centroids[40] + rng.normal(0, 0.05, (200, dim))
    angles = np.linspace(0, 4, 14)[:, None]
    chain = np.cos(angles) * np.eye(dim)[0] + np.sin(angles) * np.eye(dim)[1]
    return rng.permutation(
        np.vstack([borderline, borderline[:40], dense, chain])
    ).astype(np.float32)


@pytest.mark.parametrize(
    ("length", "min_cosine", "vectors_per_cell"),
    [(64, 0.93, 512), (24, 0.93, 4), (64, 0.997, 16)],
)
def test_edge_counts_and_groups_match_brute_force(
    spark, monkeypatch, length, min_cosine, vectors_per_cell
):
    monkeypatch.setattr(embedding_dedup, "_VECTORS_PER_CELL", vectors_per_cell)
    vectors = generate_clustered_vectors(length)
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    expected = zip(
        (adjacency.sum(axis=1) - 1).tolist(), connected_component_ids(adjacency)
    )

    df = create_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), EMBEDDINGS
    )
    assert collect_multiset(
        find_near_duplicate_vectors(df, min_cosine, vectors_per_tile=90)
    ) == {
        (vec_id, n_edges, group_id, vec_id == group_id): 1
        for vec_id, (n_edges, group_id) in enumerate(expected)
    }


def test_sample_vectors_match_brute_force(spark, sample_dir):
    assert_matches_sql(
        queries.embedding_near_dedup(spark, sample_dir), VECTOR_GROUPS, sample_dir
    )


@pytest.mark.parametrize("vectors", [[], EDGE_CASE_VECTORS], ids=["empty", "odd"])
def test_edge_case_vectors_match_brute_force(spark, tmp_path, vectors):
    data_dir = write_tables(
        tmp_path, embeddings=[(n, *row) for n, row in enumerate(vectors)]
    )
    assert_matches_sql(
        queries.embedding_near_dedup(spark, data_dir), VECTOR_GROUPS, data_dir
    )


def test_duplicate_rows_count_once_and_cosine_threshold_is_inclusive(spark):
    rows = [*[(7, [1, 0, 0, 0], 0)] * 3, (3, [1, 1, 1, 1], 0), (None, [1, 0, 0, 0], 0)]
    result_df = find_near_duplicate_vectors(
        create_df(spark, rows, EMBEDDINGS), min_cosine=0.5
    )
    assert collect_multiset(result_df) == {(3, 1, 3, True): 1, (7, 1, 3, False): 1}
