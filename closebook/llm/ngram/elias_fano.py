"""Elias-Fano encoding of a monotone sequence, with vectorized random access and successor search."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from closebook.llm.arrays import sizes_to_offsets

# Select lookup table: for each byte, the positions of its set bits in ascending order, then those of its unset bits.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.uint8).ravel()

# An 8-byte read yields at least this many bits from any bit offset. Both buffers are padded to keep it in bounds.
_READ_BITS = 56


@dataclass
class EliasFano:
    """A sequence of n values below u, stored in about 2 + log2(u / n) bits each and read in place from two buffers.

    The lowest ``width`` bits of each value are bit-packed in ``lows``. The rest are unary-encoded: value ``i`` sets
    bit ``i + (value >> width)`` of ``highs``.
    """

    width: int
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing array of values between 0 and 2 ** 56."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        lows = np.packbits(
            np.unpackbits(value_bytes, axis=1, count=width, bitorder="little"),
            bitorder="little",
        )
        set_bits = (values >> width) + np.arange(len(values))
        highs = np.zeros((set_bits[-1] + 2) // 64 * 64 + 128, bool)
        highs[set_bits] = True
        return cls(
            width,
            np.append(lows, np.zeros(8, np.uint8)),
            np.packbits(highs, bitorder="little"),
        )

    def __len__(self) -> int:
        return int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return _select(
            self._words, self._ones_before, positions
        ) - positions << self.width | self._low(positions)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element >= each value, and whether it is an exact match."""
        values = np.minimum(values, self._beyond)
        query_lows = values & (1 << self.width) - 1
        positions, sizes = self._bucket(values >> self.width)
        pending = np.flatnonzero(sizes > 1)
        starts, lengths, targets = (
            positions[pending],
            sizes[pending],
            query_lows[pending],
        )
        while len(pending):
            half = lengths >> 1
            starts += half * (self._low(starts + half - 1) < targets)
            lengths -= half
            positions[pending] = starts
            active = np.flatnonzero(lengths > 1)
            pending, starts, lengths, targets = (
                state[active] for state in (pending, starts, lengths, targets)
            )
        diff = np.where(sizes > 0, self._low(positions) - query_lows, 1)
        return positions + (diff < 0), diff == 0

    def _bucket(self, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and size of each bucket in ``highs``. A bucket is a zero-terminated run of ones."""
        starts = (
            _select(
                self._words, self._zeros_before, np.maximum(highs - 1, 0), inverted=True
            )
            + 1
        ) * (highs > 0)
        bits = _read_bits(self.highs, starts)
        sizes = np.bitwise_count(bits & ~(bits + 1) & (1 << _READ_BITS) - 1).astype(
            np.int64
        )
        overflow = np.flatnonzero(sizes == _READ_BITS)
        sizes[overflow] = (
            _select(self._words, self._zeros_before, highs[overflow], inverted=True)
            - starts[overflow]
        )
        return starts - highs, sizes

    def _low(self, positions: np.ndarray) -> np.ndarray:
        return _read_bits(self.lows, positions * self.width) & (1 << self.width) - 1

    @cached_property
    def _words(self) -> np.ndarray:
        return self.highs.view("<u8")

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._words).astype(np.int64))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self._ones_before)) - self._ones_before

    @cached_property
    def _beyond(self) -> int:
        return int(self[np.array([len(self) - 1])][0]) + 1


def _read_bits(packed: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    """Read an integer at each bit offset. Only its lowest ``_READ_BITS`` bits are guaranteed to be valid."""
    return np.ndarray(len(packed) - 7, "<i8", packed, strides=1)[bit_offsets >> 3] >> (
        bit_offsets & 7
    )


def _select(
    words: np.ndarray,
    prefix_counts: np.ndarray,
    ranks: np.ndarray,
    inverted: bool = False,
) -> np.ndarray:
    """Return the position of the set bit (or unset bit, if ``inverted``) with each rank.

    ``prefix_counts`` holds the number of such bits before each word.
    """
    word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
    word = ~words[word_index] if inverted else words[word_index]
    rank = (ranks - prefix_counts[word_index]).astype(np.uint8)
    bit_offset = np.zeros(len(ranks), np.uint8)
    for half in (32, 16, 8):
        lower_popcount = np.bitwise_count(word & (1 << half) - 1)
        is_upper = (rank >= lower_popcount).view(np.uint8)
        rank -= lower_popcount * is_upper
        word >>= is_upper * half
        bit_offset += is_upper * half
    return 64 * word_index + (
        bit_offset + _SELECT_IN_BYTE[(word & 255).view(np.int64) * 8 + rank]
    )
