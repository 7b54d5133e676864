"""Join and per-group helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from weighbridge.storage import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 1024**2

# A key is hot once it reaches the target row count of one task. The hot key list is broadcast, so
# it is capped at the million most frequent; any other key has less than a millionth of the rows.
MIN_HOT_ROWS = 200_000
MAX_HOT_KEYS = 1_000_000

_FILTER_WORDS = 2**20
_HASH, _SALT = "_hot_hash", "_hot_salt"


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame materialized to shared storage, with size metrics collected during the write."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> MaterializedTable:
        observation = Observation()
        row_bytes = sum(map(_estimate_field_bytes, df.schema))
        metrics = count("*").alias("n_rows"), coalesce(F.sum(row_bytes), lit(0)).alias(
            "n_bytes"
        )
        return cls(materialize(df.observe(observation, *metrics)), **observation.get)

    @property
    def is_small(self) -> bool:
        return self.n_rows <= MAX_BROADCAST_ROWS and self.n_bytes <= MAX_BROADCAST_BYTES

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df` to this table, broadcasting it if small and using `join_skewed` otherwise."""
        if self.is_small:
            return df.join(broadcast(self.rows), list(keys), how)
        return join_skewed(df, self.rows, keys, how)


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a value's in-memory size in bytes, which its Parquet size does not reflect."""
    value = col(f"`{field.name}`")
    if not isinstance(field.dataType, AtomicType):
        value = value.cast("string")
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(8)
    return coalesce(octet_length(value), lit(0)) + 8


def shuffle_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two DataFrames that both grow with the data and have no hot keys.

    Without the hint, the planner broadcasts a side whose files look small. These tables have so
    many repeated strings that they are tens of times larger in memory than in Parquet.
    """
    return df.join(other.hint("merge"), list(keys), how)


@dataclass(frozen=True)
class HotKeys:
    """Join key values, identified by hash, that are frequent enough to skew a shuffle partition.

    Adaptive query execution splits skewed partitions only if both sides come directly from a
    shuffle and nothing reuses the join's partitioning. A join with an aggregate, or one followed
    by a grouping on the same key, stays skewed.
    """

    keys: list[str]
    tasks_per_hash: MaterializedTable

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Eagerly detect hot keys by counting rows per hash. Shuffles only hashes and counts."""
        counts = df.groupBy(xxhash64(*keys).alias(_HASH)).count()
        hot_counts = counts.filter(col("count") >= MIN_HOT_ROWS)
        tasks_per_hash = MaterializedTable.of(
            hot_counts.select(_HASH, ceil(col("count") / MIN_HOT_ROWS).alias(_SALT))
        )
        if tasks_per_hash.n_rows > MAX_HOT_KEYS:
            tasks_per_hash = MaterializedTable.of(
                tasks_per_hash.rows.orderBy(desc(_SALT)).limit(MAX_HOT_KEYS)
            )
        return cls(list(keys), tasks_per_hash)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into (rows without hot keys, rows with hot keys). Does not shuffle."""
        if not self.tasks_per_hash.n_rows:
            return df, df.limit(0)
        return self._match(df, "left_anti"), self._match(df, "left_semi")

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, left_semi or left_anti join that spreads hot keys across tasks.

        Hot keys use a broadcast join if their lookup rows are small enough, and a salted join
        otherwise. The result does not depend on which keys are treated as hot.
        """
        if not self.tasks_per_hash.n_rows:
            return shuffle_join(df, lookup, self.keys, how)
        lookup, (cold_df, hot_df) = materialize(lookup), self.split(df)
        hot_lookup = MaterializedTable.of(self._match(lookup, "left_semi"))
        if hot_lookup.is_small:
            hot_joined = hot_lookup.join_to(hot_df, self.keys, how)
        else:
            hot_joined = self._join_salted(df, hot_lookup.rows, how)
        return shuffle_join(cold_df, lookup, self.keys, how).unionByName(hot_joined)

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        is_hot_key = xxhash64(*self.keys) == col(_HASH)
        return df.join(broadcast(self.tasks_per_hash.rows), is_hot_key, how).drop(_HASH)

    def _join_salted(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Salt each hot key's rows and join them to its lookup rows, replicated once per salt."""
        n_salts = col(_SALT)
        salted_df = self._match(df, "inner").withColumn(
            _SALT, spark_partition_id() % n_salts
        )
        all_salts = explode(sequence(lit(0), n_salts - 1))
        replicated_lookup = self._match(lookup, "inner").withColumn(_SALT, all_salts)
        return shuffle_join(
            salted_df, replicated_lookup, [*self.keys, _SALT], how
        ).drop(_SALT)


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a lookup table of any size with few rows per key.

    The join keys must have the same types on both sides.
    """
    return HotKeys.of(df, keys).join(df, lookup, how)


def broadcast_join_if_small(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `lookup` is small once materialized, and `join_skewed` otherwise."""
    return MaterializedTable.of(lookup).join_to(df, keys, how)


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to the keys in `keys_df`, allowing false positives, without shuffling `df`.

    Broadcasts a fixed-size, single-hash Bloom filter, so the false positive rate grows with the
    number of keys. The key columns must have the same types on both sides.
    """
    bit_index = pmod(xxhash64(*keys_df.columns), lit(64 * _FILTER_WORDS))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bloom_filter), is_bit_set, "left_semi")


def split_unique_and_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (rows with unique keys, rows with duplicate keys) using one shared shuffle.

    Hot keys are known to be duplicates, so their rows bypass that shuffle.
    """
    cold_df, hot_df = HotKeys.of(df, keys).split(df)
    flagged = cold_df.withColumn(
        "_alone", count("*").over(Window.partitionBy(*keys)) == 1
    )
    duplicates = flagged.filter(~col("_alone")).drop("_alone").union(hot_df)
    return flagged.filter("_alone").drop("_alone"), duplicates


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the column named by `rank`.

    Spark applies the rank limit both before and after the shuffle, so even a skewed group shuffles
    at most `limit` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, row_number().over(window)).filter(col(rank) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_n_per_group(df, keys, order_by, 1, rank="_rank").drop("_rank")


def replace_groups(
    existing: DataFrame, incoming: DataFrame, keys: DataFrame
) -> DataFrame:
    """Drop the rows of `existing` whose key appears in `keys`, then append `incoming`."""
    return broadcast_join_if_small(
        existing, keys, keys.columns, "left_anti"
    ).unionByName(incoming)
