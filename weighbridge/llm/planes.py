"""Byte-plane and bit-plane compression of unsigned 32-bit integers.

A plane holds the same byte, or the same bit, of every value in a block. The high planes of token
ids are nearly constant, so they compress to almost nothing when separated from the low planes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

BYTE_PLANES, BIT_PLANES = 8, 1
UINT32 = np.dtype("<u4")


def compress_planes(values: np.ndarray, plane_bits: int = BYTE_PLANES) -> list[bytes]:
    """Compress each plane into a Zstandard frame, lowest first, omitting all-zero high planes."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    n_bits = int(values.max(initial=0)).bit_length()
    planes = (
        (values >> shift).astype(np.uint8) for shift in range(0, n_bits, plane_bits)
    )
    if plane_bits == BIT_PLANES:
        planes = (np.packbits(plane & 1) for plane in planes)
    return [compressor.compress(plane) for plane in planes]


def decompress_planes(
    frames: Sequence[bytes], count: int, plane_bits: int = BYTE_PLANES
) -> np.ndarray:
    """Decompress `count` values from `frames`. A corrupt frame raises an error."""
    decompressor = zstandard.ZstdDecompressor()
    values = np.zeros(count, UINT32)
    for frame in reversed(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        values <<= plane_bits
        values |= (
            np.unpackbits(plane, count=count) if plane_bits == BIT_PLANES else plane
        )
    return values
