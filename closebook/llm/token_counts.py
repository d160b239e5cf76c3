"""Count the tokens of a byte-level BPE tokenizer without materializing them.

Each word starts as a linked list of bytes. A min-heap selects the adjacent pair with the lowest merge rank until no
merges remain. The token count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import json
import re
import string
from dataclasses import dataclass, field
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from closebook.llm.arrays import sizes_to_offsets
from closebook.llm.corpus import select_texts
from closebook.llm.tasks import Columns, map_text_batches
from closebook.llm.words import WordCache, EncodedWords, get_utf8_buffers

MergeRanks = dict[tuple[str, str], int]

_CHUNK_CACHE_SIZE = 1 << 20

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_ASCII_NON_LETTER = (_BYTES < 128) & ~_IS_LETTER
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(_BYTES, [*string.whitespace.encode(), 0xC2, 0xE1, 0xE2, 0xE3])


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using a byte-level BPE ``tokenizer.json``.

    No special tokens are added, but each one that appears in a text counts as a single token. Null and empty texts
    have zero tokens. Rows are processed independently of their IDs, without a shuffle; empty input returns no rows.
    Memory usage is about 10x the input size for a very long text and about 200x for a very long word.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter.from_file(tokenizer_path)
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        text = batch["text"]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(text),
            "n_tokens": broadcast_counter.value.count(text),
        }

    return map_text_batches(
        select_texts(docs),
        count_batch,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


def count_merges(word: str, ranks: MergeRanks) -> int:
    """Count the BPE merges for a word encoded as one character per byte. Ties go to the leftmost pair."""
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    symbols = [
        *word,
        "",
    ]  # The empty string is the sentinel for both ends and for slots vacated by a merge.
    next_index = list(range(1, len(word) + 2))
    prev_index = list(range(-1, len(word)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        n_merges += 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


@dataclass
class TokenCounter:
    """Counts tokens from merge ranks and special tokens. Its size is comparable to that of the tokenizer file."""

    ranks: MergeRanks
    specials: list[str]
    _memo: WordCache = field(default_factory=lambda: WordCache(_CHUNK_CACHE_SIZE))

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Load a ``tokenizer.json``, rejecting configurations that would produce incorrect counts."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        return cls(
            {tuple(pair): rank for rank, pair in enumerate(pairs)}, special_tokens
        )

    def count(self, batch: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not any(
            pc.any(pc.match_substring(batch, token)).as_py() for token in self.specials
        ):
            return self._count_ordinary(batch)
        segments = pc.split_pattern_regex(
            batch, "|".join(map(re.escape, self.specials))
        )
        start_offsets = sizes_to_offsets(segments.value_lengths().to_numpy())[:-1]
        return (
            np.add.reduceat(self._count_ordinary(segments.flatten()) + 1, start_offsets)
            - 1
        )

    def _count_ordinary(self, batch: pa.Array) -> np.ndarray:
        chunks = split_into_chunks(batch)
        return chunks.totals(
            np.array(self._memo.apply(self._count_chunk, chunks), np.int64)
        )

    def _count_chunk(self, chunk: bytes) -> int:
        words = self._splitter.pre_tokenize_str(chunk.decode())
        return len(chunk) - sum([count_merges(word, self.ranks) for word, _ in words])

    @cached_property
    def _splitter(self) -> ByteLevel:
        return ByteLevel(add_prefix_space=False)


def split_into_chunks(batch: pa.Array) -> EncodedWords:
    """Split texts at guaranteed token boundaries: after a run of letters and before a word's leading space."""
    data, offsets = get_utf8_buffers(batch)
    is_chunk_start = np.zeros(len(data), bool)
    is_chunk_start[:-1] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]]
    is_chunk_start[offsets[offsets > 0] - 1] = (
        False  # A text's trailing space does not start a word.
    )
    is_chunk_start[1:] |= _IS_LETTER[data[:-1]] & _IS_ASCII_NON_LETTER[data[1:]]
    return EncodedWords.cut(data, offsets, is_chunk_start)
