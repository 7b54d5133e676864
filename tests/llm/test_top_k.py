import math
import random

import pytest

from tests.llm.corpus import write_tables
from tests.support import assert_matches_sql, collect_multiset
from weighbridge.llm import queries
from weighbridge.llm.expected_sql import HIGHEST_INNER_PRODUCTS
from weighbridge.llm.top_k import top_k_by_inner_product

EDGE_CASE_VECTORS = [
    (0, [1.0, -0.5]),
    (50, [0.0, 0.0]),
    (100, None),
    (150, [1.0, None]),
    (200, [math.nan, 1.0]),
    (-50, [-0.001, 3.0, 2.0]),
    (1, [math.inf, 1.0]),
    (2, []),
    *((vec_id, [0.25, 0.25]) for vec_id in range(3, 12)),
]


def create_sparse_vector_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, weights map<long, long>")
    return df.selectExpr("*", "'mine' AS shard", "'mine' AS terms", "'mine' AS score")


def test_sample_vectors_match_brute_force(spark, sample_dir):
    assert_matches_sql(
        queries.exact_top_k(spark, sample_dir), HIGHEST_INNER_PRODUCTS, sample_dir
    )


@pytest.mark.parametrize("n_rows", [0, 1, 8, len(EDGE_CASE_VECTORS)])
def test_edge_case_vectors_and_ties_match_brute_force(spark, tmp_path, n_rows):
    data_dir = write_tables(tmp_path, embeddings=EDGE_CASE_VECTORS[:n_rows])
    assert_matches_sql(
        queries.exact_top_k(spark, data_dir), HIGHEST_INNER_PRODUCTS, data_dir
    )


def test_top_k_is_exact_across_shards_and_blocks(spark):
    rng = random.Random(0)
    vectors = {
        vec_id: {10**12 + rng.randrange(25): rng.randint(-2, 2) for _ in range(4)}
        for vec_id in range(150)
    }
    expected = set()
    for query_id in range(0, 150, 5):
        neg_scores = (
            (
                -sum(
                    weight * candidate.get(term, 0)
                    for term, weight in vectors[query_id].items()
                ),
                vec_id,
            )
            for vec_id, candidate in vectors.items()
            if vec_id != query_id
        )
        ranked = enumerate(sorted(neg_scores)[:7], start=1)
        expected |= {
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        }

    duplicated_df = create_sparse_vector_df(
        spark, [*vectors.items(), *vectors.items(), (None, {1: 1}), (155, None)]
    )
    result_df = top_k_by_inner_product(
        duplicated_df.filter("vec_id % 5 = 0"), duplicated_df, 7, 40
    )
    assert collect_multiset(result_df) == dict.fromkeys(expected, 1)


def test_scores_are_exact_beyond_double_precision_and_long_overflow_raises(spark):
    large_df = create_sparse_vector_df(
        spark, [(0, {1: 2**31 - 1, 2: None}), (1, {1: 2**31 - 3, 2: 5})]
    )
    assert collect_multiset(top_k_by_inner_product(large_df, large_df, 1), "score") == {
        (2**31 - 1) * (2**31 - 3): 2
    }
    overflow_df = create_sparse_vector_df(spark, [(0, {1: 2**40}), (1, {1: 2**40})])
    with pytest.raises(Exception, match="too large"):
        top_k_by_inner_product(overflow_df, overflow_df, 1).collect()
