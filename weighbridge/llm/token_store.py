"""Stores a corpus as a single sequence of token ids, sharded into seekable files for training."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count,
    lag,
    lit,
    octet_length,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from weighbridge.llm.planes import BIT_PLANES, BYTE_PLANES, UINT32
from weighbridge.llm.text_encoder import TextEncoder
from weighbridge.llm.token_file import TokenFileReader, TokenFileWriter
from weighbridge.llm.workers import (
    create_output_folder,
    map_batches,
    lengths_to_offsets,
    configure_workers,
    get_or_create_cached,
)
from weighbridge.storage import Folder
from weighbridge.task_files import create_file, open_file

IDS_PER_BLOCK = 65_536
TEXT_BYTES_PER_FILE = 40 * 1024**2

_IDS_PER_BATCH = 2**20
_WRITTEN_FILES_SCHEMA = "file_no long, n_tokens long, lowest long, highest long"


@dataclass(frozen=True)
class TokenStore:
    """A folder of token files, plus a `files` table with each file's global token offset."""

    folder: Folder

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        plane_bits: int = BYTE_PLANES,
        ids_per_block: int = IDS_PER_BLOCK,
        text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
    ) -> None:
        """Tokenize and write `docs` (`doc_id`, `text`) by ascending id, appending `end_id` to each.

        A null or empty text is stored as just `end_id`. No rows are dropped: null ids sort last, and
        duplicate ids are ordered by text hash. Other columns are ignored, and empty input produces
        an empty store. The folder must be unused.
        """
        if plane_bits not in (BIT_PLANES, BYTE_PLANES):
            raise ValueError("A plane holds one bit or one byte of each id.")
        configure_workers(self.folder.spark)
        folder_uri = create_output_folder(self.folder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_batch = next(batches, None)
            if first_batch is None:
                return
            encode = get_or_create_cached(encoder, encoder.start)
            file_no = TaskContext.get().partitionId()
            with create_file(_file_uri(folder_uri, file_no)) as file:
                writer = TokenFileWriter(file, ids_per_block, plane_bits)
                for batch in itertools.chain([first_batch], batches):
                    encoded = encode(batch["text"])
                    lengths = encoded.value_lengths().to_numpy()
                    token_ids = np.insert(
                        encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
                    )
                    writer.append(batch["doc_id"], lengths + 1, token_ids.view(UINT32))
                writer.finish()
            id_range = {
                "lowest": first_batch["doc_id"][:1],
                "highest": batch["doc_id"][-1:],
            }
            yield pa.record_batch(
                {"file_no": [file_no], "n_tokens": [writer.n_tokens], **id_range}
            )

        sorted_docs, n_files = _range_partition_by_id(docs, text_bytes_per_file)
        files = map_batches(sorted_docs, write_partition, _WRITTEN_FILES_SCHEMA)
        start = F.sum("n_tokens").over(_id_range_window()) - col("n_tokens")
        overlap_error = raise_error("The documents moved between two reads of them.")
        validated_start = (
            when(_overlaps_previous_range(), overlap_error)
            .otherwise(start)
            .alias("start")
        )
        files.select("file_no", "n_tokens", validated_start).write.parquet(
            (self.folder / "files").path
        )
        self.folder.mark_finished(n_files=n_files, end_id=end_id)

    def files(self) -> DataFrame:
        """Return the `file_no`, `n_tokens` and `start` offset of each file."""
        if self.folder.manifest() is None:
            raise FileNotFoundError(
                f"{self.folder.path} holds no finished token store."
            )
        return self.folder.spark.read.parquet((self.folder / "files").path)

    def read(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32) for each document."""
        configure_workers(self.folder.spark)
        files = self.files().repartitionById(
            self.folder.manifest()["n_files"], col("file_no").cast("int")
        )
        read_files = partial(_read_documents, folder_uri=self.folder.uri())
        return map_batches(
            files, read_files, "doc_id long, start long, n_tokens long, ids binary"
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read a slice of the global sequence, such as a training sample, in the current process."""
        overlaps_range = (col("start") < stop) & (
            col("start") + col("n_tokens") > start
        )
        parts = [np.empty(0, UINT32)]
        for file_no, n_tokens, file_start in (
            self.files().filter(overlaps_range).sort("start").collect()
        ):
            with open_file(_file_uri(self.folder.uri(), file_no)) as file:
                local_range = max(start - file_start, 0), min(
                    stop - file_start, n_tokens
                )
                parts.append(TokenFileReader(file).ids(*local_range))
        return np.concatenate(parts)


def _file_uri(folder_uri: str, file_no: int) -> str:
    return f"{folder_uri}/{file_no:08d}.planes"


def _range_partition_by_id(
    docs: DataFrame, text_bytes_per_file: int
) -> tuple[DataFrame, int]:
    """Return `docs` in sorted partitions with non-overlapping id ranges, and the partition count.

    Input that is already partitioned this way is not shuffled. Otherwise it is repartitioned before
    encoding, because Spark evaluates the upstream plan twice to determine the range boundaries.
    """
    file_no = spark_partition_id().alias("file_no")
    df = docs.select(col("doc_id").cast("long"), "text", file_no)
    partition_stats = df.groupBy("file_no").agg(
        F.min("doc_id").alias("lowest"),
        F.max("doc_id").alias("highest"),
        bool_and(col("doc_id").isNotNull()).alias("all_named"),
        F.sum(zeroifnull(octet_length("text")) + 16).alias("n_bytes"),
    )
    is_disjoint = coalesce(
        lag("highest").over(_id_range_window()) < col("lowest"), lit(True)
    )
    n_partitions, n_bytes, is_range_partitioned = (
        partition_stats.withColumn("fits", is_disjoint & col("all_named"))
        .agg(count("*"), zeroifnull(F.sum("n_bytes")), bool_and("fits"))
        .first()
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    if not is_range_partitioned or n_partitions < parallelism:
        n_partitions = max(math.ceil(n_bytes / text_bytes_per_file), parallelism)
        # Include the source partition id so that duplicate rows can span files, which limits skew.
        df = df.repartitionByRange(n_partitions, *sort_keys, "file_no")
    return df.sortWithinPartitions(*sort_keys), n_partitions


def _id_range_window() -> WindowSpec:
    """Return a window ordered by id range. It is unpartitioned, as there is only one row per file."""
    return Window.orderBy(asc_nulls_last("lowest"), "file_no")


def _overlaps_previous_range() -> Column:
    return lag("highest").over(_id_range_window()) > col("lowest")


def _read_documents(
    batches: Iterator[pa.RecordBatch], *, folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for file_info in itertools.chain.from_iterable(
        batch.to_pylist() for batch in batches
    ):
        with open_file(_file_uri(folder_uri, file_info["file_no"])) as file:
            reader = TokenFileReader(file)
            doc_ids, lengths = (
                column.combine_chunks() for column in reader.documents().columns
            )
            offsets = lengths_to_offsets(lengths)
            _, batch_starts = np.unique(
                offsets[:-1] // _IDS_PER_BATCH, return_index=True
            )
            for start, stop in itertools.pairwise([*batch_starts, len(lengths)]):
                doc_starts = offsets[start:stop]
                token_ids = np.split(
                    reader.ids(doc_starts[0], offsets[stop]),
                    doc_starts[1:] - doc_starts[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        "start": file_info["start"] + doc_starts,
                        "n_tokens": lengths[start:stop],
                        "ids": [doc_tokens.tobytes() for doc_tokens in token_ids],
                    }
                )
