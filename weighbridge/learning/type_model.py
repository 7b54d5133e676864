"""Linear discriminant model with one centre per type and a covariance matrix shared by all types.

Residuals from a type's centre are correlated: larger engines come with more power and weight.
Pooling the residuals makes it possible to score types with only a few records. The centres are
stored in a DataFrame, and records are scored against all of them, one block of types at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    ln,
    map_from_entries,
    pmod,
    struct,
    transform,
    try_divide,
)

from weighbridge.learning.features import (
    MAX_PLAUSIBLE_Z_SCORE,
    compute_robust_statistics,
)
from weighbridge.operators.joins import shuffle_join, broadcast_join_if_small
from weighbridge.shipping import ship_package
from weighbridge.storage import materialize, release

TYPES_PER_BLOCK = 4_096

_TYPES_PER_BATCH = 16
# Initial values of the score columns, before a record is compared with any type.
_DEFAULT_SCORE_EXPRS = {
    "likeliest": "CAST(NULL AS STRING)",
    "unlikeliness": "DOUBLE('inf')",
    "distance": "DOUBLE('inf')",
    "misfit": "DOUBLE('inf')",
    "suspect": "0L",
    "expected": "CAST(NULL AS DOUBLE)",
}


@dataclass(frozen=True)
class TypeModel:
    """`types` holds each `kind`, its `centre` and a `rarity` penalty in squared-distance units."""

    types: DataFrame
    covariance: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, n_measures: int) -> TypeModel:
        """Fit one class per non-null `kind` on the `measures` arrays, which may contain nulls."""
        ship_package(df.sparkSession)
        df = df.select("kind", "measures").dropna(subset="kind")
        stats_df = materialize(compute_robust_statistics(df, ["kind"]))
        dof = col("n_values") - 1
        pooled_spread = try_divide(F.sum(dof * col("spread")), F.sum(dof))
        default_centre = np.zeros(n_measures)
        spread = np.ones(n_measures)
        for i, mean, pooled_value in (
            stats_df.groupBy("at").agg(avg("centre"), pooled_spread).collect()
        ):
            default_centre[i], spread[i] = mean, pooled_value or 1.0

        counts_df = materialize(df.groupBy("kind").count())
        max_count = counts_df.agg(F.max("count")).first()[0] or 1
        centre_by_measure = map_from_entries(
            collect_list(struct("at", "centre"))
        ).alias("known")
        centre = transform(
            lit(default_centre), lambda mean, i: coalesce(col("known")[i], mean)
        )
        types_df = materialize(
            shuffle_join(
                counts_df,
                stats_df.groupBy("kind").agg(centre_by_measure),
                ["kind"],
                "left",
            ).select(
                "kind",
                centre.alias("centre"),
                (2 * ln(max_count / col("count"))).alias("rarity"),
            )
        )
        correlation = _estimate_correlation(
            broadcast_join_if_small(df, types_df, ["kind"]), spread
        )
        return cls(types_df, correlation * np.outer(spread, spread))

    def explain(self, df: DataFrame) -> DataFrame:
        """Score each row's `measures` against every type, ignoring missing measures.

        Adds `likeliest`, the type predicted without using the row's own `kind`, and `distance`,
        the squared Mahalanobis distance to the best-fitting type, including a rarity penalty for
        types other than the row's own. `suspect` is the index of the most anomalous measure, and
        `expected` is its expected value given the other measures.
        """
        n_blocks = math.ceil(self.types.count() / TYPES_PER_BLOCK)
        df = df.withColumns(
            {name: expr(default) for name, default in _DEFAULT_SCORE_EXPRS.items()}
        )
        materialized_dfs = []
        for block_no in range(n_blocks):
            if block_no:
                df = materialize(df)
                release(*materialized_dfs)
                materialized_dfs = [df]
            block_df = self.types.where(pmod(F.hash("kind"), lit(n_blocks)) == block_no)
            score_block = partial(
                _score_batches, block_df.toArrow().sort_by("kind"), self.covariance
            )
            df = df.mapInArrow(score_block, df.schema.toNullable())
        return df.drop("unlikeliness", "misfit")


def _estimate_correlation(df: DataFrame, spread: np.ndarray) -> np.ndarray:
    n = len(spread)
    partial_sums_df = df.mapInArrow(
        partial(_compute_pairwise_sums, spread), "place long, amount double"
    )
    totals = np.zeros(2 * n * n + 1)
    for i, total in partial_sums_df.groupBy("place").sum("amount").collect():
        totals[i] = total
    (products, squares), n_rows = totals[:-1].reshape(2, n, n), max(totals[-1], 1)
    correlation = products / np.maximum(np.sqrt(squares * squares.T), 1e-9)
    np.fill_diagonal(correlation, 1.0)
    # Each pair is estimated on different records, so clip eigenvalues to keep the matrix invertible.
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    return (
        eigenvectors * np.maximum(eigenvalues, max(n_rows**-0.5, 0.01))
    ) @ eigenvectors.T


def _to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a matrix with one row per array, one column per measure and NaN for nulls."""
    return (
        pc.list_flatten(arrays).to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
    )


def _compute_pairwise_sums(
    spread: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's pairwise-complete sums of z-score products and squares, and row count."""
    for batch in batches:
        z_scores = (
            _to_matrix(batch["measures"]) - _to_matrix(batch["centre"])
        ) / spread
        is_valid = np.abs(z_scores) <= MAX_PLAUSIBLE_Z_SCORE
        z_scores = np.where(is_valid, z_scores, 0.0)
        sums = np.append(
            [z_scores.T @ z_scores, (z_scores**2).T @ is_valid], batch.num_rows
        )
        yield pa.record_batch({"place": np.arange(sums.size), "amount": sums})


def _score_batches(
    types: pa.Table, covariance: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        measures = _to_matrix(batch["measures"])
        present = ~np.isnan(measures)
        both_present = present[:, :, None] & present[:, None, :]
        precision = np.linalg.inv(
            np.where(both_present, covariance, np.eye(len(covariance)))
        )
        best = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in _DEFAULT_SCORE_EXPRS
        }
        for type_batch in types.to_batches(_TYPES_PER_BATCH):
            label_idx = (
                pc.index_in(batch["kind"], type_batch["kind"]).fill_null(-1).to_numpy()
            )
            for result in _score_against_types(
                type_batch, measures, precision, label_idx
            ):
                metric = next(iter(result))
                is_better = result[metric] < best[metric]
                best |= {
                    name: np.where(is_better, result[name], best[name])
                    for name in result
                }
        for name, values in best.items():
            field_idx = batch.schema.get_field_index(name)
            column = pa.array(values, batch.schema.types[field_idx], from_pandas=True)
            batch = batch.set_column(field_idx, name, column)
        yield batch


def _score_against_types(
    types: pa.RecordBatch,
    measures: np.ndarray,
    precision: np.ndarray,
    label_idx: np.ndarray,
) -> Iterator[dict[str, np.ndarray]]:
    """Score each record against `types`. The first key of each result is the metric to minimise."""
    row_idx = np.arange(len(measures))
    rarity = types["rarity"].to_numpy()
    # From here on, the three axes are record, type and measure.
    residuals = np.nan_to_num(measures[:, None] - _to_matrix(types["centre"]))
    weighted_residuals = residuals @ precision
    distances = (weighted_residuals * residuals).sum(axis=2)

    penalised_distances = distances + rarity
    predicted_types = types["kind"].to_numpy(zero_copy_only=False)[
        penalised_distances.argmin(axis=1)
    ]
    yield {
        "unlikeliness": penalised_distances.min(axis=1),
        "likeliest": predicted_types,
    }
    distances = np.where(
        label_idx[:, None] == np.arange(types.num_rows), distances, penalised_distances
    )
    yield {"distance": distances.min(axis=1)}

    # A single outlier can make another type appear closer, so identify the anomalous measure using
    # the type that fits best after its largest squared conditional z-score is log-damped.
    conditional_residuals = weighted_residuals / precision.diagonal(0, 1, 2)[:, None]
    squared_z = np.where(
        np.isnan(measures)[:, None], -1.0, weighted_residuals * conditional_residuals
    )
    max_squared_z = squared_z.max(axis=2).clip(min=0)
    robust_distances = distances - max_squared_z + np.log1p(max_squared_z)
    type_idx = robust_distances.argmin(axis=1)
    outlier_idx = squared_z[row_idx, type_idx].argmax(axis=1)
    expected = (
        measures[row_idx, outlier_idx]
        - conditional_residuals[row_idx, type_idx, outlier_idx]
    )
    yield {
        "misfit": robust_distances.min(axis=1),
        "suspect": outlier_idx,
        "expected": expected,
    }
