"""Detect skewed word pairs that have too many distinct successors for a single shard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from closebook.llm.arrays import hash_pairs, mix64

# A pair is salted only above this many sampled successors, so that none of its salt buckets is left empty.
SAMPLES_PER_PART = 64


@dataclass
class SaltedPairs:
    """Word pairs salted by successor: their hashes (``keys``) and the number of salt buckets for each (``parts``).

    There are fewer salted pairs than shards.
    """

    keys: Sequence[int] = ()
    parts: Sequence[int] = ()

    @classmethod
    def of(cls, sampled: DataFrame) -> SaltedPairs:
        """Build from the ``key`` and ``word`` columns of trigrams whose last word is in a vocabulary sample.

        Sampling affects only shard assignment. All trigrams are still counted.
        """
        successor_counts = (
            sampled.distinct()
            .groupBy("key")
            .count()
            .where(f"count > {SAMPLES_PER_PART}")
        )
        skewed_pairs = sorted(
            successor_counts.selectExpr(
                "key", f"ceil(count / {SAMPLES_PER_PART})"
            ).collect()
        )
        return cls(
            [key for key, _ in skewed_pairs],
            [n_buckets for _, n_buckets in skewed_pairs],
        )

    def find(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of trigrams whose context is a salted pair, and the index of each pair in ``keys``."""
        pair_ids = (
            self._index.get_indexer(hash_context(ngrams))
            if self.keys
            else np.empty(0, np.int64)
        )
        indices = np.flatnonzero(pair_ids >= 0)
        return indices, pair_ids[indices]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys, np.int64)


def hash_context(trigrams: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each trigram's two context words."""
    return hash_pairs(
        mix64(trigrams[2].view(np.uint64)), trigrams[1].view(np.uint64)
    ).view(np.int64)
