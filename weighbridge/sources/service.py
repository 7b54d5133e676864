"""DataFrame interface to the specification service, and a stub that replays recorded responses."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when
from pyspark.sql.types import BooleanType, IntegerType, StringType

from weighbridge.operators.joins import shuffle_join, prefilter, top_n_per_group
from weighbridge.schema import struct_of
from weighbridge.sources.grid import CELL_COLUMNS
from weighbridge.sources.responses import is_successful_response

MAX_ATTEMPTS = 3

RESPONSE_SCHEMA = struct_of(
    make=StringType(),
    year=IntegerType(),
    n_tries=IntegerType(),
    status=IntegerType(),
    body=StringType(),
    ok=BooleanType(),
)


class Service(Protocol):
    """Interface for fetching a response for each (make, year) cell of the request grid."""

    @property
    def address(self) -> str:
        """Service identifier, used to prevent reusing a snapshot from a different service."""

    @property
    def cells_per_slice(self) -> int | None:
        """Number of cells to fetch between checkpoints, or None if refetching is cheap."""

    def fetch(self, cells: DataFrame, earlier_passes: int = 0) -> DataFrame:
        """Request each cell, retrying until it succeeds or its attempts are exhausted.

        Returns one `RESPONSE_SCHEMA` row per cell, with the last attempt's status and body.
        The result is lazy and every action resends the requests, so materialize it before use.
        `earlier_passes` is the number of times these cells have already exhausted their attempts.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays responses: a cell's nth attempt gets its nth response by `response_id`, if any."""

    responses: DataFrame
    max_tries: int = MAX_ATTEMPTS
    address: str = "recorded"
    cells_per_slice: int | None = None

    def fetch(self, cells: DataFrame, earlier_passes: int = 0) -> DataFrame:
        prior_attempts = earlier_passes * self.max_tries
        responses_df = self.responses
        if earlier_passes:
            # Few cells are retried, so filter out all other response bodies before the shuffle.
            responses_df = prefilter(responses_df, cells.select(*CELL_COLUMNS))
        attempts_df = (
            top_n_per_group(
                responses_df,
                CELL_COLUMNS,
                ["response_id"],
                prior_attempts + self.max_tries,
            )
            .withColumn("try_no", col("rank_no") - prior_attempts)
            .filter(col("try_no") > 0)
        )
        cell_attempts_df = shuffle_join(cells, attempts_df, CELL_COLUMNS, "left")
        ok, attempt = col("ok"), col("try_no")
        terminal_attempt = when(ok | (attempt == self.max_tries), attempt)
        return (
            cell_attempts_df.withColumn("ok", is_successful_response())
            .groupBy(*CELL_COLUMNS)
            .agg(
                min_by(struct(attempt, "status", "body", ok), terminal_attempt).alias(
                    "last"
                )
            )
            .select(
                *CELL_COLUMNS,
                coalesce("last.try_no", lit(self.max_tries)).alias("n_tries"),
                "last.status",
                "last.body",
                coalesce("last.ok", lit(False)).alias("ok"),
            )
        )
