"""SentencePiece encoding via a partitioned cache of the corpus's distinct chunks, and decoding.

A chunk is a word with its leading whitespace markers. As long as no piece spans a word and the
markers after it, a text's token ids are its chunks' ids concatenated. Encoding has three stages:

1. Each batch of texts deduplicates its chunks and sends one request packet per cache partition.
   The texts are reduced to a layout, which records a packet and a position in it for each word.
   The layout is written to shared storage.
2. Each cache partition tokenizes its uncached chunks and responds to each packet with token ids.
3. The responses are grouped by batch and joined back by position, using the batch's layout.

Each word is thus tokenized once per corpus and shuffled once per batch, regardless of frequency.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, sha2
from sentencepiece import SentencePieceProcessor

from weighbridge.llm.id_table import (
    TokenIdCache,
    as_bytes,
    join_by_position,
    unpack_ids,
)
from weighbridge.llm.planes import compress_planes, decompress_planes
from weighbridge.llm.workers import (
    batch_udf,
    map_batches,
    lengths_to_offsets,
    configure_workers,
    get_or_create_cached,
)
from weighbridge.storage import scratch_folder
from weighbridge.task_files import create_file, open_file

WORD_BOUNDARY_MARKER = "▁"

# Appending this protobuf field to a model disables its character map, leading marker and whitespace
# trimming. Chunks have already been through these normalisation steps.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_LAYOUT_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "n_chunks": pa.list_(pa.int32()),
        "n_packets": pa.int32(),
        "packet_nos": pa.list_(pa.binary()),
        "positions": pa.list_(pa.binary()),
    }
)
# A request packet holds chunks; a response packet holds their token ids.
_PACKET_SCHEMA = "batch string, partition int, packet binary"
_TEXTS_PER_BATCH = 256


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A tokenizer whose ids and texts exactly match `sentencepiece` with sampling disabled."""

    model: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> SentencePieceTokenizer:
        """Load a model on the driver to ship to tasks, rejecting it if its pieces span words."""
        tokenizer = cls(Path(path).read_bytes())
        processor = tokenizer._processor()
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        if WORD_BOUNDARY_MARKER not in pieces or any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError(
                f"The pieces of {path} do not all end before the next word's marker."
            )
        return tokenizer

    def encode(
        self,
        docs: DataFrame,
        add_eos: bool = True,
        n_partitions: int | None = None,
        *,
        and_decode: bool = False,
    ) -> DataFrame:
        """Tokenize `docs` (`doc_id`, `text`), returning `doc_id` and `ids` for each row.

        A null text is encoded as an empty string. Duplicate rows and null ids are preserved, other
        columns are ignored, and empty input yields no rows. The chunk cache has `n_partitions`,
        defaulting to `spark.sql.shuffle.partitions`. `and_decode` is equivalent to calling `decode`
        on the result, but needs one Python worker per task instead of two.
        """
        spark = docs.sparkSession
        configure_workers(spark)
        n_partitions = n_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        layout_dir = scratch_folder(spark, "layouts").uri()
        reassemble = partial(self._join, layout_dir, add_eos, and_decode)
        schema = "doc_id long, ids array<int>" + (
            ", decoded string" if and_decode else ""
        )
        # Sort so that a retried task produces the same batches.
        texts = docs.select(col("doc_id").cast("long"), "text")
        return (
            texts.sortWithinPartitions("doc_id", "text")
            .transform(
                map_batches,
                partial(self._ask, layout_dir, n_partitions),
                _PACKET_SCHEMA,
            )
            .repartitionById(n_partitions, "partition")
            .transform(map_batches, self._answer, _PACKET_SCHEMA)
            .repartition(4 * n_partitions, "batch")
            .sortWithinPartitions("batch", "partition")
            .transform(map_batches, reassemble, schema)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `ids` into a `decoded` column, replacing any column with that name.

        A list that is null, or contains a null or an out-of-vocabulary id, decodes to null.
        """
        configure_workers(df.sparkSession)
        processor = self._processor()

        @batch_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return _decode(processor, id_lists)

        return df.withColumn("decoded", decode_ids("ids"))

    def _processor(self, overrides: bytes = b"") -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model + overrides, num_threads=1)

    def _ask(
        self, layout_dir: str, n_partitions: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        processor = self._processor()
        # A batch id hashes all of the task's input so far, so different batching gives different ids.
        running_hash = xxhash.xxh3_128(seed=TaskContext.get().partitionId())
        for batch in batches:
            layout, partitions, packets = _partition_batch(
                processor, batch, n_partitions
            )
            running_hash.update(b"".join([layout, *packets]))
            batch_id = running_hash.hexdigest()
            with create_file(_layout_uri(layout_dir, batch_id)) as file:
                file.write(layout)
            batch_ids = [batch_id] * len(packets)
            yield pa.record_batch(
                {"batch": batch_ids, "partition": partitions, "packet": packets}
            )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = self._processor(_NO_NORMALISATION)
        cache = TokenIdCache(processor.encode, processor.vocab_size())
        compressor = zstandard.ZstdCompressor()
        decompressor = zstandard.ZstdDecompressor()

        def tokenize_packet(packet: bytes) -> bytes:
            return compressor.compress(
                cache.look_up(decompressor.decompress(packet).split(b" "))
            )

        for batch in batches:
            responses = map(tokenize_packet, as_bytes(batch["packet"]))
            column_index = batch.schema.get_field_index("packet")
            yield batch.set_column(
                column_index, "packet", pa.array(responses, pa.binary())
            )

    def _join(
        self,
        layout_dir: str,
        add_eos: bool,
        and_decode: bool,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor = get_or_create_cached(self, self._processor)
        for doc_ids, ids in _reassemble_token_ids(
            layout_dir, processor.vocab_size(), batches
        ):
            if add_eos:
                ids = _append_eos(ids, processor.eos_id())
            decoded = {"decoded": _decode(processor, ids)} if and_decode else {}
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids, **decoded})


def ids_digest(ids: Column) -> Column:
    """Return the hex SHA-256 digest of the ids, formatted as space-separated decimals."""
    return sha2(concat_ws(" ", ids.cast("array<string>")), 256)


def _layout_uri(layout_dir: str, batch_id: str) -> str:
    return f"{layout_dir}/{batch_id[:2]}/{batch_id}"


def _partition_batch(
    processor: SentencePieceProcessor, batch: pa.RecordBatch, n_partitions: int
) -> tuple[pa.Buffer, np.ndarray, list[bytes]]:
    """Hash-partition a batch's chunks, returning its layout, partition ids and their packets."""
    n_chunks, indices, chunks = _deduplicate_chunks(processor, batch["text"])
    partition_by_chunk = np.fromiter(map(zlib.crc32, chunks), np.uint32) % n_partitions
    partitions, packet_by_chunk, sizes = np.unique(
        partition_by_chunk, return_inverse=True, return_counts=True
    )
    # Put frequent chunks first so that most positions are small and compress well.
    order = np.lexsort((-np.bincount(indices), packet_by_chunk))
    starts = lengths_to_offsets(sizes)
    position_by_chunk = (np.argsort(order) - starts[packet_by_chunk]).astype(np.uint32)
    compress = zstandard.ZstdCompressor().compress
    packets = [
        compress(b" ".join(group)) for group in np.split(chunks[order], starts[1:-1])
    ]
    layout = {
        "doc_ids": batch["doc_id"].to_pylist(),
        "n_chunks": n_chunks,
        "n_packets": len(packets),
        "packet_nos": compress_planes(packet_by_chunk.astype(np.uint32)[indices]),
        "positions": compress_planes(position_by_chunk[indices]),
    }
    serialized_layout = pa.RecordBatch.from_pylist([layout], _LAYOUT_SCHEMA).serialize()
    return serialized_layout, partitions.astype(np.int32), packets


def _deduplicate_chunks(
    processor: SentencePieceProcessor, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk count per text, each chunk's dictionary index, and the distinct chunks."""

    def delimit_chunks(text: pa.Scalar) -> bytes:
        """Insert a space before each run of markers; normalised text has no spaces of its own."""
        normalised = processor.normalize(text.as_py() or "")
        return (
            normalised.replace(WORD_BOUNDARY_MARKER, f" {WORD_BOUNDARY_MARKER}")
            .replace(f"{WORD_BOUNDARY_MARKER} ", WORD_BOUNDARY_MARKER)
            .encode()
        )

    chunks = pc.split_pattern(pa.array(map(delimit_chunks, texts), pa.binary()), " ")
    encoded = chunks.flatten().dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return chunks.value_lengths().to_numpy(), encoded.indices.to_numpy(), distinct


def _reassemble_token_ids(
    layout_dir: str, vocabulary_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    decompress = zstandard.ZstdDecompressor().decompress
    rows = (row for batch in batches for row in batch.to_pylist())
    for batch_id, responses in itertools.groupby(rows, key=lambda row: row["batch"]):
        unpacked = [
            unpack_ids(decompress(row["packet"]), vocabulary_size) for row in responses
        ]
        with open_file(_layout_uri(layout_dir, batch_id)) as file:
            (layout,) = pa.ipc.read_record_batch(
                file.read_buffer(), _LAYOUT_SCHEMA
            ).to_pylist()
        if layout["n_packets"] != len(unpacked):
            raise RuntimeError("The texts changed between two attempts to read them.")
        ids_by_chunk = pa.concat_arrays(unpacked)
        starts = lengths_to_offsets(list(map(len, unpacked)))
        offsets = lengths_to_offsets(layout["n_chunks"])
        packet_nos, positions = (
            decompress_planes(layout[field], offsets[-1])
            for field in ("packet_nos", "positions")
        )
        for first_doc in range(0, len(layout["doc_ids"]), _TEXTS_PER_BATCH):
            doc_slice = slice(first_doc, first_doc + _TEXTS_PER_BATCH)
            n_chunks = layout["n_chunks"][doc_slice]
            chunk_slice = slice(offsets[first_doc], offsets[first_doc + len(n_chunks)])
            chunk_indices = starts[packet_nos[chunk_slice]] + positions[chunk_slice]
            doc_ids = pa.array(layout["doc_ids"][doc_slice], pa.int64())
            yield doc_ids, join_by_position(ids_by_chunk, chunk_indices, n_chunks)


def _append_eos(id_lists: pa.ListArray, eos_id: int) -> pa.ListArray:
    lengths = id_lists.value_lengths().to_numpy()
    ids = np.insert(id_lists.flatten().to_numpy(), np.cumsum(lengths), eos_id)
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths + 1), ids)


def _decode(processor: SentencePieceProcessor, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
    invalid_indices = np.flatnonzero((ids < 0) | (ids >= processor.vocab_size()))
    is_valid = np.array(id_lists.is_valid())
    is_valid[offsets.searchsorted(invalid_indices, "right") - 1] = False
    texts = (
        (processor.decode(ids[start:stop].tolist()) or "").encode() if valid else None
        for valid, start, stop in zip(is_valid, offsets, offsets[1:])
    )
    return pa.array(texts, pa.string())
