"""What the operators that run Python in their tasks have in common."""

from __future__ import annotations

import signal
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from weighbridge.shipping import ship_package
from weighbridge.storage import Folder

T = TypeVar("T")
ArrayFunction = Callable[[pa.Array], pa.Array]

BYTES_PER_BATCH = 8 * 1024**2

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_IDLE_SECONDS = 0.3
_WORKER_CACHE: dict[Hashable, Any] = {}


def configure_workers(spark: SparkSession) -> None:
    """Ship the package, and limit the bytes of an Arrow batch unless the session has a limit.

    A batch of text takes about ten times its size once it is split into words.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BYTES_PER_BATCH)


def batch_udf(return_type: str) -> Callable[[ArrayFunction], Callable[..., Column]]:
    """Like `arrow_udf`, but a worker gives its memory back when it falls idle."""

    def decorate(function: ArrayFunction) -> Callable[..., Column]:
        def task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with _release_memory_when_idle():
                yield from map(function, batches)

        task.__name__ = function.__name__
        return arrow_udf(task, return_type)

    return decorate


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like `mapInArrow`, but a worker gives its memory back when it falls idle."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _release_memory_when_idle():
            yield from function(batches)

    return rows.mapInArrow(task, schema)


def get_or_create_cached(key: Hashable, make: Callable[[], T]) -> T:
    """`make()`, which the tasks of one worker pass on to each other until the worker falls idle."""
    if key not in _WORKER_CACHE:
        _WORKER_CACHE[key] = make()
    return _WORKER_CACHE[key]


@contextmanager
def _release_memory_when_idle() -> Iterator[None]:
    """Idle workers stay alive, and their allocators would keep all the memory they ever used.

    It is released shortly after a task, unless the next one starts first and can reuse it. Only the
    thread that used the memory can release it, hence a signal and not a timer thread.
    """
    signal.setitimer(signal.ITIMER_REAL, 0)
    yield
    signal.signal(signal.SIGALRM, _release_memory)
    signal.setitimer(signal.ITIMER_REAL, _IDLE_SECONDS)


def _release_memory(*signal_details: object) -> None:
    _WORKER_CACHE.clear()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjoining runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def create_output_folder(folder: Folder) -> str:
    """Create a folder that tasks will write files into, and return its URI. It must be unused."""
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty.")
    folder.create()
    return folder.uri()
