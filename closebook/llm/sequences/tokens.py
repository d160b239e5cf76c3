"""Tokenize documents with a byte-level BPE tokenizer and split them into pieces that fit in a sequence."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from closebook.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, concat_ranges
from closebook.llm.corpus import select_texts
from closebook.llm.tasks import Columns, map_text_batches
from closebook.llm.token_counts import TokenCounter, split_into_chunks
from closebook.llm.words import WordCache, get_utf8_buffers

ID_BYTES = 4

_CHUNK_CACHE_SIZE = 1 << 20
_BATCH_BYTES = 4 << 20
# The character that represents a space in a byte-level vocabulary.
_SPACE = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"


def tokenize_and_split(
    docs_df: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``end_id`` is appended to each document's tokens, so a null or empty text yields one piece containing only that id.
    Only documents longer than ``capacity`` are split, and only their first piece may be shorter than ``capacity``.
    Rows are processed independently without a shuffle, regardless of their ids and other columns, and empty input
    returns no rows. A task needs about ten times the size of its longest text in memory, and more if the text contains
    a special token.
    """
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(
        CachingEncoder.from_file(tokenizer_path)
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        encoded = broadcast_encoder.value.encode(batch["text"])
        data, offsets = get_utf8_buffers(
            pc.binary_join_element_wise(encoded, _pack_ids([end_id]), b"")
        )
        n_tokens = np.diff(offsets) // ID_BYTES
        n_pieces = -(-n_tokens // capacity)
        doc_indices = offsets_to_segment_ids(sizes_to_offsets(n_pieces))
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        stop = n_tokens[doc_indices] - (n_pieces[doc_indices] - 1 - piece) * capacity
        start = np.maximum(stop - capacity, 0)
        length = stop - start
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(length * ID_BYTES)),
            pa.py_buffer(data),
        ]
        ids = pa.Array.from_buffers(pa.large_binary(), len(piece), buffers)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece,
            "start": start,
            "length": length,
            "ids": ids,
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_text_batches(select_texts(docs_df), tokenize_batch, schema, _BATCH_BYTES)


@dataclass
class CachingEncoder:
    """A tokenizer wrapper that caches the encoding of each distinct word instead of tokenizing every text in full."""

    tokenizer: Tokenizer
    specials: list[str]
    _memo: WordCache = field(default_factory=lambda: WordCache(_CHUNK_CACHE_SIZE))

    @classmethod
    def from_file(cls, path: str) -> CachingEncoder:
        """Load a ``tokenizer.json``, rejecting tokenizers that do not encode words independently."""
        return cls(Tokenizer.from_file(path), TokenCounter.from_file(path).specials)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Special token strings are encoded as their special token ids."""
        chunks = split_into_chunks(texts)
        encoded_chunks = pa.array(
            self._memo.apply(self._encode_chunk, chunks), pa.binary()
        )
        encoded = pc.binary_join(
            pa.LargeListArray.from_arrays(
                chunks.offsets, encoded_chunks.take(chunks.codes)
            ),
            b"",
        )
        for special in self.specials:
            if pc.any(
                has_special := pc.match_substring_regex(texts, rf"\Q{special}\E")
            ).as_py():
                reencoded = pa.array(
                    map(self._encode_text, texts.filter(has_special).to_pylist()),
                    pa.binary(),
                )
                encoded = pc.replace_with_mask(encoded, has_special, reencoded)
        return encoded

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if not chunk.removeprefix(b" ").isalpha():
            return self._encode_text(chunk.decode())
        # Alphabetic words can skip pre-tokenization, which accounts for most of the tokenizer's work.
        return _pack_ids(
            [
                token.id
                for token in self.tokenizer.model.tokenize(
                    chunk.decode().replace(" ", _SPACE)
                )
            ]
        )

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
