"""Recompression (Jeż, 2015) of word sequences, used to select an anchor for each sliding window.

Each round first replaces every run of one symbol with a new symbol, then partitions the alphabet into left and right
symbols and replaces every left-right pair. A new symbol is identified by the hash of what it replaces, and that hash
also determines its side. Symbols are therefore consistent across tasks without any coordination.

Identical passages get the same parse except near their ends. To bound this effect, each symbol tracks its *context*:
the span of words that the rounds inspected to produce it. Wherever those words recur, so does the symbol. A window's
*anchor* is the top-ranked symbol whose context lies inside it, so identical windows always have the same anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from closebook.llm.arrays import hash_pairs, run_offsets, mix64

ROUNDS = 7

# Symbols of this many words are selective enough. Longer ones would need a wider context and anchor fewer windows.
ANCHOR_WORDS = 8

_MIN_ANCHOR_WORDS = 3
_HASH_BITS = 56


class Symbols(NamedTuple):
    """A parse in which symbol ``i`` covers the words ``borders[i]:borders[i + 1]``, with context ``low[i]:high[i]``."""

    names: np.ndarray
    borders: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(word_hashes: np.ndarray, rounds: int = ROUNDS) -> Iterator[Symbols]:
    """Yield the parse of a sequence of word hashes after each round."""
    borders = np.arange(len(word_hashes) + 1, dtype=np.int32)
    symbols = Symbols(word_hashes, borders, borders[:-1], borders[1:])
    for round_index in range(rounds):
        symbols = _compress_pairs(_compress_runs(symbols, word_hashes), round_index)
        yield symbols


def window_anchors(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of each full sliding window of ``width`` words, or 0 for a window with no anchor.

    Symbols are ranked by greatest length (capped at ``ANCHOR_WORDS``), then earliest round, then largest hash.
    """
    n_windows = max(len(word_hashes) - width + 1, 0)
    # Row k holds the best candidate for the 2 ** k windows from each position. Two such blocks cover any range.
    sparse_table = np.zeros((width.bit_length(), n_windows), np.uint64)
    for round_index, symbols in enumerate(recompress(word_hashes) if n_windows else ()):
        sizes = np.diff(symbols.borders)
        first = np.maximum(symbols.high - width, 0)
        last = np.minimum(symbols.low, n_windows - 1)
        candidates = np.flatnonzero((sizes >= _MIN_ANCHOR_WORDS) & (first <= last))
        first, last = first[candidates], last[candidates]
        priority = (
            np.minimum(sizes[candidates], ANCHOR_WORDS).astype(np.uint64) * ROUNDS
            - round_index
        )
        anchors = priority << _HASH_BITS | symbols.names[candidates] >> 64 - _HASH_BITS
        levels = np.log2(last - first + 1).astype(np.int64)
        np.maximum.at(sparse_table.ravel(), levels * n_windows + first, anchors)
        np.maximum.at(
            sparse_table.ravel(), levels * n_windows + last + 1 - (1 << levels), anchors
        )
    for level in reversed(range(len(sparse_table) - 1)):
        half = 1 << level
        np.maximum(
            sparse_table[level], sparse_table[level + 1], out=sparse_table[level]
        )
        np.maximum(
            sparse_table[level, half:],
            sparse_table[level + 1, :-half],
            out=sparse_table[level, half:],
        )
    return sparse_table[0]


def _compress_runs(symbols: Symbols, word_hashes: np.ndarray) -> Symbols:
    bounds = run_offsets(symbols.names)
    first, last = bounds[:-1], bounds[1:] - 1
    hashes = symbols.names[first]
    borders = symbols.borders[bounds]
    repeated = np.flatnonzero(first != last)
    hashes[repeated] = hash_pairs(
        mix64((last - first)[repeated].astype(np.uint64)), hashes[repeated]
    )

    # The adjacent word usually confirms a run boundary. If it could extend the run, add the adjacent symbol's context.
    starts, stops = borders[:-1], borders[1:]
    low = np.minimum(symbols.low[first], starts - 1)
    high = np.maximum(symbols.high[last], stops + 1)
    first_words = word_hashes[starts]
    last_words = word_hashes[stops - 1]
    ambiguous = np.flatnonzero(last_words[1:] == last_words[:-1]) + 1
    low[ambiguous] = np.minimum(low[ambiguous], symbols.low[first[ambiguous] - 1])
    ambiguous = np.flatnonzero(first_words[1:] == first_words[:-1])
    high[ambiguous] = np.maximum(high[ambiguous], symbols.high[last[ambiguous] + 1])
    return Symbols(hashes, borders, low, high)


def _compress_pairs(symbols: Symbols, round_index: int) -> Symbols:
    is_left = symbols.names & 1 << round_index != 0
    is_boundary = np.ones(len(is_left) + 1, bool)
    is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
    bounds = np.flatnonzero(is_boundary)
    first, last = bounds[:-1], bounds[1:] - 1
    hashes = symbols.names[first]
    paired = np.flatnonzero(first != last)
    hashes[paired] = hash_pairs(hashes[paired], symbols.names[last[paired]])

    # An unpaired symbol depends on the neighbour it could have paired with, so it inherits that neighbour's context.
    low = np.concatenate([[-1], symbols.low], dtype=np.int32)[first + is_left[first]]
    high = np.concatenate([symbols.high, symbols.borders[-1:] + 1])[
        last + is_left[last]
    ]
    return Symbols(hashes, symbols.borders[bounds], low, high)
