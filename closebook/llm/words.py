"""Tokenize and dictionary-encode batches of text, so that each distinct word is stored and processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from closebook.llm.arrays import sizes_to_offsets

_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded texts, where text ``i`` has the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets).respelled(
            encoded.dictionary
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> EncodedWords:
        """Split the output of ``get_utf8_buffers`` wherever ``is_word_start`` is true, preserving every byte."""
        is_word_start = np.append(is_word_start, True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def respelled(self, dictionary: pa.Array) -> EncodedWords:
        """Replace each distinct word with its entry in ``dictionary``, dropping words whose replacement is empty."""
        is_nonempty = (pc.binary_length(dictionary).to_numpy() > 0)[self.codes]
        offsets = self.offsets - np.searchsorted(
            np.flatnonzero(~is_nonempty), self.offsets
        )
        return EncodedWords(dictionary, self.codes[is_nonempty], offsets)

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Hashes are stable across batches."""
        distinct_words = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which holds one integer per distinct word, over the words of each text."""
        return np.diff(sizes_to_offsets(values[self.codes])[self.offsets])

    def lists(self) -> pa.LargeListArray:
        """Decode each text into a list of words."""
        return pa.LargeListArray.from_arrays(
            self.offsets, self.distinct.take(self.codes)
        )


@dataclass
class WordCache:
    """A cache of results for short words, reused across batches and cleared once it exceeds ``capacity`` entries."""

    capacity: int
    _known: dict = field(default_factory=dict)

    def apply(self, func: Callable[[Any], Any], words: EncodedWords) -> list:
        """Apply ``func`` to each distinct word, reusing cached results. ``func`` must not return None."""
        if len(self._known) > self.capacity:
            self._known.clear()
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        results = list(map(self._known.get, distinct_words))
        for index in [index for index, result in enumerate(results) if result is None]:
            results[index] = func(distinct_words[index])
            if len(distinct_words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[distinct_words[index]] = results[index]
        return results


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
