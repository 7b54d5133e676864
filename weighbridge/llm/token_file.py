"""A random-access file format that stores token ids as compressed planes.

    magic | planes of block 0 | planes of block 1 | ... | chunk index | document index | trailer

All blocks but the last hold the same number of ids. The chunk index stores each block's offset and
plane sizes, and the document index lists the documents in order with their token counts. Both are
Arrow IPC streams. The trailer is the little-endian `_TRAILER` struct.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from weighbridge.llm.planes import UINT32, compress_planes, decompress_planes

_MAGIC = b"IDPLANE1"
# Chunk index offset, document index offset, total token count, ids per block, bits per plane, magic.
_TRAILER = struct.Struct("<QQQII8s")
_CHUNK_INDEX_SCHEMA = pa.schema(
    {"offset": pa.int64(), "plane_sizes": pa.list_(pa.int32())}
)
_DOCUMENT_INDEX_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


class TokenFileWriter:
    """Writes documents in order, buffering less than one block of ids between calls."""

    def __init__(
        self, file: pa.NativeFile, ids_per_block: int, plane_bits: int
    ) -> None:
        self._file = file
        self._ids_per_block = ids_per_block
        self._plane_bits = plane_bits
        self._pending = np.empty(0, UINT32)
        self._chunks: list[dict] = []
        self._documents: list[pa.RecordBatch] = []
        self.n_tokens = 0
        file.write(_MAGIC)

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._documents.append(
            pa.record_batch([doc_ids, lengths], schema=_DOCUMENT_INDEX_SCHEMA)
        )
        self.n_tokens += len(token_ids)
        pending = np.concatenate([self._pending, token_ids])
        *blocks, remainder = np.split(
            pending, range(0, len(pending) + 1, self._ids_per_block)[1:]
        )
        for block in blocks:
            self._write_block(block)
        self._pending = remainder.copy()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block(self._pending)
        chunk_index_offset = self._write_table(
            pa.Table.from_pylist(self._chunks, _CHUNK_INDEX_SCHEMA)
        )
        doc_index_offset = self._write_table(
            pa.Table.from_batches(self._documents, _DOCUMENT_INDEX_SCHEMA)
        )
        layout = self.n_tokens, self._ids_per_block, self._plane_bits
        self._file.write(
            _TRAILER.pack(chunk_index_offset, doc_index_offset, *layout, _MAGIC)
        )

    def _write_block(self, token_ids: np.ndarray) -> None:
        frames = compress_planes(token_ids, self._plane_bits)
        self._chunks.append(
            {"offset": self._file.tell(), "plane_sizes": list(map(len, frames))}
        )
        self._file.writelines(frames)

    def _write_table(self, table: pa.Table) -> int:
        offset = self._file.tell()
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
            stream.write_table(table)
        self._file.write(sink.getvalue())
        return offset


class TokenFileReader:
    """Reads only the blocks in the requested range. A truncated or corrupt file raises an error."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._trailer_at = max(file.size() - _TRAILER.size, 0)
        trailer = file.read_at(_TRAILER.size, self._trailer_at)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        chunk_index_offset, self._documents_at, *layout, _ = _TRAILER.unpack(trailer)
        self.n_tokens, self._ids_per_block, self._plane_bits = layout
        self._chunks = self._read_table(
            chunk_index_offset, self._documents_at
        ).to_pylist()

    def documents(self) -> pa.Table:
        """Return the document index (`doc_id`, `n_tokens`) in file order."""
        return self._read_table(self._documents_at, self._trailer_at)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions [`start`, `stop`) of this file."""
        first_block, offset = divmod(start, self._ids_per_block)
        blocks = map(
            self._read_block, range(first_block, -(-stop // self._ids_per_block))
        )
        return np.concatenate([np.empty(0, UINT32), *blocks])[
            offset : offset + stop - start
        ]

    def _read_block(self, block_no: int) -> np.ndarray:
        chunk = self._chunks[block_no]
        self._file.seek(chunk["offset"])
        count = min(self._ids_per_block, self.n_tokens - block_no * self._ids_per_block)
        frames = list(map(self._file.read, chunk["plane_sizes"]))
        return decompress_planes(frames, count, self._plane_bits)

    def _read_table(self, start: int, stop: int) -> pa.Table:
        return pa.ipc.open_stream(self._file.read_at(stop - start, start)).read_all()
