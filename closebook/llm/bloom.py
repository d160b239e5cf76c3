"""A Bloom filter over 64-bit hashes, built with Spark from a table of any size and probed with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from closebook.llm.arrays import mix64
from closebook.llm.tasks import Columns, map_arrow_batches

# Cap the filter at 32 MiB. Beyond a million hashes, the false positive rate grows instead of the size.
_MAX_SLOTS = 1 << 22
_SLOTS_PER_HASH = 4
_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit slots. The slot count is a power of two."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of hashes, whose low bits must be uniformly distributed."""
        num_slots = min(1 << (df.count() * _SLOTS_PER_HASH).bit_length(), _MAX_SLOTS)

        def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                hashes = batch[column].to_numpy().view(np.uint64)
                for _ in range(_PROBES):
                    slot, mask = _slot_and_mask(hashes, num_slots)
                    yield {"slot": slot, "bits": mask.view(np.int64)}
                    hashes = mix64(hashes)

        masks_df = map_arrow_batches(
            df.select(column), compute_masks, "slot bigint, bits bigint"
        )
        populated_slots = (
            masks_df.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        )
        slots = np.zeros(num_slots, np.int64)
        slots[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
        return cls(slots.view(np.uint64))

    def positions_of_members(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` found in the filter, with occasional false positives."""
        positions = np.arange(len(hashes))
        for _ in range(_PROBES):
            slot, mask = _slot_and_mask(hashes, len(self.slots))
            hits = np.flatnonzero(self.slots[slot] & mask != 0)
            positions = positions[hits]
            hashes = mix64(hashes[hits])
        return positions


def _slot_and_mask(hashes: np.ndarray, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 6 & num_slots - 1).view(np.int64), np.uint64(1) << (hashes & 63)
