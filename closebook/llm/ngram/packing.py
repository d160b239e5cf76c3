"""Compact binary encoding of integer arrays, used to serialize tokens for shuffles."""

from functools import cache

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, using only as many planes as the largest value needs."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = [(values >> 8 * byte).astype(np.uint8) for byte in range(width)]
    stream = _compressor().compressobj(width * len(values))
    # Flush a block after each plane so that the planes are entropy-coded separately.
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into an int64 array."""
    *lower_planes, top_plane = np.frombuffer(
        _decompressor().decompress(packed[1:]), np.uint8
    ).reshape(packed[0], -1)
    values = top_plane.astype(np.int64)
    for plane in reversed(lower_planes):
        values <<= 8
        values |= plane
    return values


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Map signed integers to non-negative ones for ``pack`` by moving the sign to the least significant bit."""
    return values << 1 ^ values >> 63


def zigzag_decode(values: np.ndarray) -> np.ndarray:
    """Restore signed integers from the output of ``zigzag_encode``."""
    return values >> 1 ^ -(values & 1)


@cache
def _compressor() -> zstandard.ZstdCompressor:
    """Return a compressor with a high minimum match length, since only long matches help on this data."""
    return zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            1, min_match=7
        )
    )


@cache
def _decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()
