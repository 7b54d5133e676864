"""Base class for checkpointed streaming jobs that run continuously or until caught up."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weighbridge.storage import Folder, temporary_steps

# Keep state on disk and checkpoint only changes, so micro-batch cost does not grow with state size.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `home`.

    A job started with the same `home` resumes from that checkpoint. `source` names the input table.
    """

    source: ClassVar[str]

    def __init__(self, home: Folder) -> None:
        self.home = home

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Projections here are pushed down to the source."""

    @abstractmethod
    def store(self, rows: DataFrame, epoch_id: int) -> None:
        """Write the prepared rows of micro-batch `epoch_id`. Must be idempotent."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job with a `DataStreamWriter` trigger, such as processingTime="1 minute"."""

        def write_micro_batch(rows: DataFrame, epoch_id: int) -> None:
            with temporary_steps():
                self.store(rows, epoch_id)

        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(write_micro_batch)
            .trigger(**trigger)
        )
        with _use_state_store_defaults(stream.sparkSession):
            return writer.start(checkpointLocation=(self.home / "checkpoint").path)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any state store settings that are unset in the session.

    A streaming query copies the session config at startup, so it retains these defaults.
    """
    missing_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch while it is written to multiple tables.

    Eager evaluation also commits the streaming state when the tables already contain the
    micro-batch and skip reading it.
    """
    # Without this, even a tiny micro-batch keeps every shuffle partition and writes one file each.
    # A streaming query has its own session, so this setting does not affect the caller's.
    rows.sparkSession.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
    )
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
