"""Weighted source mixing by deterministic, hash-based sampling of documents.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled with
the documents whose sampling hash (`lot`) is below a threshold. A histogram of word counts by source
and hash prefix locates the bucket containing that threshold, and only that bucket is refined.
Documents are never sorted or shuffled. All budgets use the same hashes, so a smaller mix is always
a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from weighbridge.operators.joins import MaterializedTable, shuffle_join
from weighbridge.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLING_HASH_BITS = 60


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give each `source` a `weight`, cycling through `weights` in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in weights])[source_index % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan: the copies of each document (`doc_id`, `text`, `source`) for each budget.

    Documents are never split, so a source misses its target by at most half a document. Rows with
    the same id and text share a sampling hash and count as one document of their combined size. A
    null source is treated like any other, sources without a positive weight contribute nothing, and
    a null or blank text has size 0. Empty input yields no rows, and results are deterministic.
    """

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float],
        max_epochs: int,
        seed: int = 0,
        bucket_bits: int = 12,
    ) -> SourceMix:
        """Allocate each budget, a multiple of the total words, by `weights` (`source`, `weight`).

        No document is sampled more than `max_epochs` times. Any shortfall caused by this cap is
        redistributed among the other sources in proportion to their weights.
        """
        size = word_count(col("text")).alias("size")
        sizes = materialize(
            docs.select("doc_id", _source_join_key(), _sampling_hash(seed), size)
        )
        sources = shuffle_join(
            sizes.groupBy("pool").agg(F.sum("size").alias("source_size")),
            weights.groupBy(_source_join_key()).agg(F.sum("weight").alias("weight")),
            ["pool"],
            "left",
        )
        targets = materialize(_compute_word_targets(sources, budgets, max_epochs))
        thresholds = _compute_sampling_thresholds(
            sizes.filter("size > 0"), targets, bucket_bits
        )
        quotas = shuffle_join(targets, thresholds, ["pool", "budget"], "left").fillna(
            0, "threshold"
        )
        return cls(sizes, quotas, tuple(budgets), seed)

    def report(self, budget: float) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `copies` per row."""
        rows = self._with_copies(self.sizes, budget)
        sampled_words = (col("size") * col("copies")).alias("taken")
        return rows.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the sampled documents with all their columns, one row per planned copy."""
        keyed = docs.select(
            _source_join_key(), _sampling_hash(self.seed), struct("*").alias("row")
        )
        exploded_copies = explode(array_repeat(lit(0), "copies"))
        return (
            self._with_copies(keyed, budget)
            .select("row", exploded_copies)
            .select("row.*")
        )

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets} only."
            )
        quotas = MaterializedTable.of(self.quotas.filter(col("budget") == budget))
        copies = col("epochs") + (col("lot") < col("threshold")).cast("int")
        return quotas.join_to(df, ["pool"]).withColumn("copies", copies)


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("pool")


def _sampling_hash(seed: int) -> Column:
    doc_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLING_HASH_BITS
    )
    return doc_hash.alias("lot")


def _compute_word_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the word `target` per source and budget, as full `epochs` and a remainder (`rest`).

    Uses water-filling: sources reach their cap in order of words per unit of weight. Each row
    computes the remaining words per unit of weight as if its source were the first uncapped one.
    That value never exceeds the true level and equals it for the correct source, so the maximum is
    used. The windows hold only one row per source.
    """
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    budget_window = Window.partitionBy("budget")
    preceding_window = budget_window.orderBy(
        try_divide(size, weight), "pool"
    ).rowsBetween(Window.unboundedPreceding, -1)
    max_words = when(weight > 0, size * max_epochs).otherwise(0)
    words_left = col("budget") * F.sum(size).over(budget_window) - zeroifnull(
        F.sum(max_words).over(preceding_window)
    )
    weight_left = F.sum(weight).over(budget_window) - zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    epochs = zeroifnull(floor(try_divide("target", size))).cast("int")
    return (
        sources.withColumn("budget", explode(lit(sorted(set(map(float, budgets))))))
        .withColumn("level", try_divide(words_left, weight_left))
        .withColumn(
            "target", least(max_words, weight * F.max("level").over(budget_window))
        )
        .withColumns({"epochs": epochs, "rest": col("target") - epochs * size})
    )


def _compute_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Find the hash threshold below which the total document size is closest to `rest`.

    Returns one row per source and budget with a positive `rest`.
    """
    keys = ["pool", "budget"]
    size = col("size")
    remainder = col("rest")
    pending = targets.filter(remainder > 0).select(
        *keys, remainder, lit(0).cast("long").alias("bucket")
    )
    shift, resolved = _SAMPLING_HASH_BITS, []
    while not resolved or not pending.isEmpty():
        bucketed = sizes.withColumn("bucket", shiftright("lot", shift))
        candidates = MaterializedTable.of(pending).join_to(bucketed, ["pool", "bucket"])
        shift = max(shift - bucket_bits, 0)
        histogram = candidates.groupBy(
            *keys, remainder, shiftright("lot", shift).alias("bucket")
        ).agg(
            F.sum(size).alias("size"),
            F.min("lot").alias("lowest"),
            F.max("lot").alias("highest"),
        )
        preceding_size = (
            F.sum(size).over(Window.partitionBy(*keys).orderBy("bucket")) - size
        )
        boundary = materialize(
            histogram.withColumn("rest", remainder - preceding_size).filter(
                (remainder > 0) & (remainder <= size)
            )
        )
        threshold = (col("lowest") + (2 * remainder >= size).cast("long")).alias(
            "threshold"
        )
        resolved.append(boundary.filter("lowest = highest").select(*keys, threshold))
        pending = boundary.filter("lowest < highest").select(*keys, remainder, "bucket")
    return reduce(DataFrame.unionByName, resolved)
