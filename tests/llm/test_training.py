import zlib

import numpy as np
import pytest

from tests.support import collect_multiset
from weighbridge.llm.training import balanced_sample, fit_linear_svm, assign_fold


def test_fold_is_assigned_by_crc32_of_id_string(spark):
    folds_df = spark.range(-5, 20).toDF("doc_id").withColumn("fold", assign_fold(5))
    assert set(collect_multiset(folds_df)) == {
        (n, zlib.crc32(str(n).encode()) % 5) for n in range(-5, 20)
    }


def test_balanced_sample_caps_size_and_keeps_all_rare_class_rows(spark):
    label_expr = (
        "CASE WHEN id < 3 THEN 'rare' WHEN id % 2 = 0 THEN 'common' END AS label"
    )
    df = spark.range(20_000).selectExpr("id", label_expr)
    assert collect_multiset(balanced_sample(df, "id", "label", 100), "label") == {
        "rare": 3,
        "common": 50,
    }
    with pytest.raises(ValueError, match="cannot cover"):
        balanced_sample(df, "id", "label", 1)


def test_balanced_sample_ignores_duplicates_and_nulls(spark):
    ids_df = spark.range(60_000)
    duplicated_df = ids_df.selectExpr("id % 3 AS id", "'copied' AS label")
    skewed_df = ids_df.selectExpr("least(id, 500)", "'flooded'")
    sparse_df = ids_df.selectExpr("CASE WHEN id < 7 THEN id END", "'sparse'")
    df = duplicated_df.union(skewed_df).union(sparse_df)
    sample_df = balanced_sample(df, "id", "label", 150)
    assert collect_multiset(sample_df, "label") == {
        "copied": 3,
        "flooded": 50,
        "sparse": 7,
    }
    assert collect_multiset(sample_df) == collect_multiset(
        balanced_sample(df.distinct(), "id", "label", 150)
    )


def test_linear_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5))
    labels = np.sign(features[:, 0] - features[:, 1] + 0.5 + rng.normal(0, 0.3, 300))
    weights, bias = fit_linear_svm(features, labels > 0, cost=2.0)
    dual_coefs = 2.0 * labels * np.maximum(1 - labels * (features @ weights + bias), 0)
    assert np.allclose(
        [*weights, bias], [*(dual_coefs @ features), dual_coefs.sum()], atol=0.02
    )
