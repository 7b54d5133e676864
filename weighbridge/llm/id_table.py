"""A word-to-token-id cache that tokenizes each word on its first lookup."""

from __future__ import annotations

from collections.abc import Callable, Collection
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from weighbridge.llm.workers import lengths_to_offsets

MAX_CACHE_BYTES = 128 * 1024**2

_BYTES_PER_ENTRY = 150
_WORDS_PER_CALL = 4_096


class TokenIdCache:
    """Caches token ids per word, evicting the newest half of its entries above `max_bytes`.

    The words seen last tend to be the rarest. Eviction affects performance but never results.
    """

    def __init__(
        self,
        tokenize: Callable[[list[bytes]], list[list[int]]],
        vocabulary_size: int,
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._segment = tokenize
        self._max_bytes = max_bytes
        self._type = _id_dtype(vocabulary_size)
        self._packed_ids: dict[bytes, bytes] = {}
        self._n_bytes = 0

    def look_up(self, words: list[bytes]) -> bytes:
        """Return the token ids of the given distinct words, packed for `unpack_ids`."""
        while self._n_bytes > self._max_bytes:
            self._packed_ids = dict(
                islice(self._packed_ids.items(), len(self._packed_ids) // 2)
            )
            self._n_bytes = _estimate_size_bytes(
                self._packed_ids, self._packed_ids.values()
            )
        misses = [word for word in words if word not in self._packed_ids]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            batch = misses[start : start + _WORDS_PER_CALL]
            packed = self._pack(self._segment(batch))
            self._packed_ids.update(zip(batch, packed))
            self._n_bytes += _estimate_size_bytes(batch, packed)
        return b"".join(map(self._packed_ids.__getitem__, words))

    def _pack(self, id_lists: list[list[int]]) -> list[bytes]:
        """Serialize each list as little-endian integers, terminated by the dtype's maximum."""
        ends = np.cumsum(np.fromiter(map(len, id_lists), np.int64))
        ids = np.fromiter(chain.from_iterable(id_lists), self._type)
        values = np.insert(ids, ends, np.iinfo(self._type).max)
        stops = ((ends + np.arange(len(ends)) + 1) * self._type.itemsize).tolist()
        buffer = values.tobytes()
        return [buffer[start:stop] for start, stop in zip([0, *stops], stops)]


def _estimate_size_bytes(words: Collection[bytes], packed: Collection[bytes]) -> int:
    return sum(map(len, chain(words, packed))) + _BYTES_PER_ENTRY * len(words)


def as_bytes(words: pa.Array) -> list[bytes]:
    """Convert an Arrow array to a list of bytes, ten times as fast as `to_pylist`."""
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def unpack_ids(packed: bytes, vocabulary_size: int) -> pa.ListArray:
    """Deserialize a lookup result into one list of token ids per word."""
    values = np.frombuffer(packed, _id_dtype(vocabulary_size))
    is_end = values == np.iinfo(values.dtype).max
    lengths = np.diff(np.flatnonzero(is_end), prepend=-1) - 1
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), values[~is_end].astype(np.int32)
    )


def join_by_position(
    ids_by_word: pa.ListArray, positions: np.ndarray, words_per_text: np.ndarray
) -> pa.ListArray:
    """Build each text's token ids by concatenating the entries of `ids_by_word` at `positions`."""
    ordered_ids = ids_by_word.take(positions)
    offsets = ordered_ids.offsets.take(lengths_to_offsets(words_per_text))
    return pa.ListArray.from_arrays(offsets, ordered_ids.values)


def _id_dtype(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size < 2**16 else "<u4")
