"""A SentencePiece vocabulary represented as byte strings with log probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from closebook.llm.arrays import sizes_to_offsets

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass
class PieceModel:
    """The bytes and log probability of each piece id. ``ordinary_ids`` match text, with ``byte_ids`` as fallback."""

    spellings: list[bytes]
    log_probs: np.ndarray
    ordinary_ids: list[int]
    byte_ids: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        """Load a lossless model. It must have byte fallback and no normalisation other than adding a leading space.

        BPE scores are merge ranks, so BPE pieces are assigned probabilities from their order using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        probe = "A  \N{LATIN SMALL LIGATURE FI}\n "
        if processor.unk_id() in byte_ids or processor.normalize(
            probe
        ) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(f"{path} normalises text or lacks byte fallback")

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ordinary_ids = [
            piece
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        ]
        id_to_bytes = {
            piece: processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in ordinary_ids
        }
        id_to_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(byte_ids.tolist())
        }
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()

        scores = np.array([processor.get_score(piece) for piece in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(ids)
            scores -= np.logaddexp.reduce(scores[ordinary_ids])
        return cls(
            [id_to_bytes.get(piece, b"") for piece in ids],
            scores,
            ordinary_ids,
            byte_ids,
        )

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and ids of pieces found in ``data``, grouped by increasing length.

        A match starting at position ``i`` is at most ``max_lengths[i]`` bytes long.
        """
        transitions, terminal_ids = self._trie
        positions = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        while len(positions):
            transition_ids = transitions.get_indexer(
                states << 8 | data[positions + length]
            )
            length += 1
            piece_ids = terminal_ids[transition_ids]
            matched = np.flatnonzero(piece_ids >= 0)
            yield positions[matched], piece_ids[matched]
            active = np.flatnonzero(
                (transition_ids >= 0) & (max_lengths[positions] > length)
            )
            positions = positions[active]
            states = transition_ids[active] + 1

    def breaks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of forced split points, where no piece contains a byte together with the preceding one."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._never_together.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def spell(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, keeping the leading space added during encoding."""
        offsets = sizes_to_offsets(piece_ids.value_lengths().to_numpy())
        piece_bytes = pa.LargeListArray.from_arrays(
            offsets, self._spellings.take(piece_ids.flatten())
        )
        return pc.binary_join(piece_bytes, pa.scalar(b"", pa.large_binary()))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The byte length of each piece, indexed by id."""
        return pc.binary_length(self._spellings).to_numpy()

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self.spellings, pa.large_binary())

    @cached_property
    def _never_together(self) -> np.ndarray:
        byte_pairs = [
            a << 8 | b
            for piece in self.ordinary_ids
            for a, b in pairwise(self.spellings[piece])
        ]
        return ~np.isin(np.arange(1 << 16), byte_pairs)

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """The trie's transitions and the piece id that each one completes, or -1 if none.

        Transition ``i`` is keyed by its source state and input byte, and leads to state ``i + 1``.
        """
        bytes_to_id = {self.spellings[piece]: piece for piece in self.ordinary_ids}
        prefixes = sorted(
            {
                piece_bytes[: end + 1]
                for piece_bytes in bytes_to_id
                for end in range(len(piece_bytes))
            }
        )
        prefix_to_state = {
            prefix: state for state, prefix in enumerate([b"", *prefixes])
        }
        transitions = pd.Index(
            [prefix_to_state[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes],
            np.int64,
        )
        return transitions, np.array(
            [*(bytes_to_id.get(prefix, -1) for prefix in prefixes), -1], np.int32
        )
