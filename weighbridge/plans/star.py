"""Star schema for the catalogue: one fact row per record, with model and engine dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, row_number, struct, xxhash64
from pyspark.sql.types import IntegerType, LongType, StructType

from weighbridge.functions.text import fingerprint
from weighbridge.operators.columns import filter_without_pushdown
from weighbridge.operators.joins import shuffle_join, broadcast_join_if_small
from weighbridge.schema import CURATED_COLUMNS, CURATED_SCHEMA, prepend_fields
from weighbridge.sinks.bucketed import BucketedTable
from weighbridge.storage import (
    Folder,
    materialize,
    materialize_for_sort,
    temporary_steps,
    generate_unique_name,
)

DIMENSIONS = {
    "model_id": ("make", "model"),
    "engine_id": ("engine", "displacement", "bore_stroke", "cooling"),
}

# Hashed IDs are in [2**52, 2**53), which a double represents exactly. Sequence IDs are below that.
_FIRST_HASHED_ID = 2**52


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row per distinct combination of `columns`, including nulls.

    Each member has a stable surrogate key hashed from its values, so records can derive it without
    a shuffle join. On a hash collision, the member gets a sequence ID, which requires a lookup.
    """

    table: BucketedTable
    id_column: str
    columns: tuple[str, ...]

    @classmethod
    def under(
        cls, base_dir: Folder, id_column: str, columns: tuple[str, ...]
    ) -> Dimension:
        attribute_schema = StructType([CURATED_SCHEMA[name] for name in columns])
        schema = prepend_fields(attribute_schema, **{id_column: LongType()})
        table = BucketedTable(base_dir / id_column.removesuffix("_id"), schema, columns)
        return cls(table, id_column, columns)

    def admit(self, records_df: DataFrame, label: str) -> None:
        """Insert new dimension members, each with a unique surrogate key.

        Sequence IDs are interleaved across partitions to avoid assigning them all in one task.
        """
        existing_df = self.table.read()
        members_df = records_df.select(self._member).distinct()
        new_members_df = shuffle_join(
            members_df, existing_df.select(self._member), ["member"], "left_anti"
        )
        member_id = col(self.id_column)
        hashed_df = new_members_df.select("member.*").withColumn(
            self.id_column, self._hashed_id
        )
        existing_ids_df = existing_df.select(member_id, lit(True).alias("taken"))
        collision_rank = row_number().over(
            Window.partitionBy(member_id).orderBy(*self.columns)
        )
        candidates_df = shuffle_join(
            hashed_df, existing_ids_df, [self.id_column], "left"
        ).withColumn("granted", col("taken").isNull() & (collision_rank == 1))
        max_sequence_id = (
            existing_df.filter(member_id < _FIRST_HASHED_ID)
            .agg(F.max(member_id))
            .first()[0]
            or 0
        )
        num_partitions = int(
            records_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partition_id = pmod(xxhash64(*self.columns), lit(num_partitions))
        row_num = (
            row_number()
            .over(Window.partitionBy(partition_id).orderBy(*self.columns))
            .cast("long")
        )
        sequence_id = max_sequence_id + row_num * num_partitions - partition_id
        collisions_df = candidates_df.filter(~col("granted")).withColumn(
            self.id_column, sequence_id
        )
        self.table.append(candidates_df.filter("granted").union(collisions_df), label)

    def with_ids(self, records_df: DataFrame) -> DataFrame:
        """Replace this dimension's columns with its surrogate key. Call `admit` first."""
        collisions_df = self.table.read().filter(col(self.id_column) != self._hashed_id)
        lookup_df = collisions_df.select(self._member, self.id_column)
        joined_df = broadcast_join_if_small(
            records_df.select("*", self._member), lookup_df, ["member"], "left"
        )
        member_id = coalesce(self.id_column, self._hashed_id)
        return joined_df.withColumn(self.id_column, member_id).drop(
            "member", *self.columns
        )

    @property
    def _hashed_id(self) -> Column:
        return _FIRST_HASHED_ID + pmod(
            xxhash64(fingerprint(self.columns)), _FIRST_HASHED_ID
        )

    @property
    def _member(self) -> Column:
        """A null-safe join key over the dimension's columns."""
        return struct(*self.columns).alias("member")


@dataclass(frozen=True)
class StarSchema:
    """Fact and dimension tables. Dimensions load first, so an interruption cannot orphan facts."""

    facts: BucketedTable
    dimensions: tuple[Dimension, ...]

    @classmethod
    def under(cls, base_dir: Folder) -> StarSchema:
        dimension_cols = {name for columns in DIMENSIONS.values() for name in columns}
        schema = prepend_fields(
            StructType(
                [field for field in CURATED_SCHEMA if field.name not in dimension_cols]
            ),
            load_no=IntegerType(),
            **dict.fromkeys(DIMENSIONS, LongType()),
        )
        return cls(
            BucketedTable(base_dir / "facts", schema, keys=(), sort_by=("year",)),
            tuple(
                Dimension.under(base_dir, *dimension)
                for dimension in DIMENSIONS.items()
            ),
        )

    def load(self, curated_df: DataFrame, load_no: int) -> None:
        """Idempotently append the records as load `load_no`. A retry writes only missing data."""
        label = f"load {load_no}"
        for table in (self.facts, *(dimension.table for dimension in self.dimensions)):
            table.ensure()
        if self.facts.has(label):
            return
        with temporary_steps():
            records_df = materialize_for_sort(curated_df.select(*CURATED_COLUMNS))
            facts_df = records_df.withColumn("load_no", lit(load_no))
            for dimension in self.dimensions:
                dimension.admit(records_df, generate_unique_name(label))
                facts_df = dimension.with_ids(facts_df)
            self.facts.append(facts_df, label)

    def read(self) -> DataFrame:
        """Return denormalized facts with their `load_no`, surrogate keys and all curated columns.

        Dimensions are joined to the distinct key combinations first, and the result to the facts,
        so the fact table is shuffled at most once regardless of the number of dimensions.
        """
        id_cols = list(DIMENSIONS)
        facts_df = self.facts.read_in_runs()
        lookup_df = facts_df.select(*id_cols).distinct()
        for dimension in self.dimensions:
            members_df = dimension.table.read()
            lookup_df = broadcast_join_if_small(
                materialize(lookup_df), members_df, [dimension.id_column]
            )
        # Facts for the same model share most strings, so sorting improves shuffle compression.
        # The no-op filter stops Spark from eliminating a sort that directly precedes a join.
        sorted_df = filter_without_pushdown(
            facts_df.sortWithinPartitions(*id_cols), lit(True)
        )
        return broadcast_join_if_small(sorted_df, lookup_df, id_cols).select(
            "load_no", *id_cols, *CURATED_COLUMNS
        )
