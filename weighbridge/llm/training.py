"""Utilities for training small classifiers: bounded sampling in Spark and a linear SVM solver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, crc32, lit, pmod, xxhash64

from weighbridge.operators.joins import MaterializedTable, top_n_per_group

_TOLERANCE = 1e-4


def assign_fold(n_folds: int) -> Column:
    """Assign a zero-based fold: the CRC-32 of `doc_id` as a string, modulo `n_folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def balanced_sample(
    df: DataFrame, item_col: str, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` distinct (item, label) pairs, with an equal quota per label.

    Sampling is hash-based, so it is deterministic and unaffected by duplicate rows.
    Pairs containing a null are dropped.
    """
    labelled = df.select(item_col, label_col).dropna()
    class_counts = MaterializedTable.of(
        labelled.groupBy(label_col).agg(approx_count_distinct(item_col).alias("count"))
    )
    if class_counts.n_rows > max_rows:
        raise ValueError(
            f"{max_rows} rows cannot cover {class_counts.n_rows} values of {label_col}."
        )
    quota = max_rows // max(class_counts.n_rows, 1)
    sample_key = pmod(xxhash64(item_col), lit(2**48)) / 2**48
    # Pre-filter so that only slightly more than the quota is shuffled, regardless of class size.
    sampled = class_counts.join_to(labelled, [label_col]).filter(
        sample_key < (1.25 * quota + 30) / col("count")
    )
    deduplicated = sampled.select(item_col, label_col).distinct()
    return top_n_per_group(
        deduplicated, [label_col], [sample_key, item_col], quota
    ).select(item_col, label_col)


def fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float | np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss and return its weights and bias.

    Solves the primal with Newton's method (Keerthi and DeCoste, 2005) until the loss converges.
    `cost` is the penalty parameter C, given as a scalar or per row.
    """
    sign = np.where(is_positive, 1, -1).astype(np.float32)
    signed_features = np.hstack([features, np.ones((len(sign), 1))], dtype=np.float32)
    signed_features *= sign[:, None]
    cost = np.broadcast_to(cost, sign.shape).astype(np.float32)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights + cost @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights, prev_loss = np.zeros(signed_features.shape[1], np.float32), np.inf
    while (current_loss := compute_loss(weights)) < (1 - _TOLERANCE) * prev_loss:
        is_support = signed_features @ weights < 1
        support_vectors = (
            signed_features if is_support.all() else signed_features[is_support]
        )
        step = _newton_step(support_vectors, cost[is_support], weights)
        weights = min(
            [weights, *(weights + step / 2**halvings for halvings in range(9))],
            key=compute_loss,
        )
        prev_loss = current_loss
    return weights[:-1], float(weights[-1])


def _newton_step(
    support_vectors: np.ndarray, cost: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, without forming the Hessian."""
    residual = (cost * (1 - support_vectors @ weights)) @ support_vectors - weights
    step = np.zeros_like(weights)
    direction = residual
    sq_norm = residual @ residual
    threshold = sq_norm * _TOLERANCE
    while sq_norm > threshold:
        hessian_product = (
            direction + (cost * (support_vectors @ direction)) @ support_vectors
        )
        step_size = sq_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / sq_norm * direction
        sq_norm = residual @ residual
    return step


def margin_to_confidence(margins: np.ndarray) -> np.ndarray:
    """Map margins to [0, 1], giving 0.5 on the decision boundary and 0.95 at a margin of 1."""
    return 0.5 + 0.5 * np.tanh(1.5 * margins.astype(float))
