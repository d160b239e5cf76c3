"""A single-hash Bloom filter that separates candidate join rows from non-matching rows before the shuffle.

Each key is hashed to one bit in a table of bitmaps. A row whose bit is not set cannot match any key. The filter runs
entirely in the JVM, and the table is broadcast since it never exceeds 32 MiB. The false positive rate is about 1 in 30
for up to eight million keys. More keys raise the rate, which costs time but does not affect the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    conv,
    getbit,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from closebook.plans.staging import stage

MAX_BITMAPS = 1 << 13

# The size of one Spark bitmap, 4 KiB.
_BITMAP_BITS = 1 << 15
_BITS_PER_KEY = 32


@dataclass(frozen=True)
class BitmapFilter:
    """A Bloom filter on the column ``key``, spread over ``size`` bitmaps. ``bitmaps`` holds the non-empty ones."""

    key: str
    size: int
    bitmaps: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_bitmaps: int = MAX_BITMAPS
    ) -> BitmapFilter:
        """Build a filter from the values of the column ``key``, including null. Scans ``df`` twice."""
        n_bitmaps = min(df.count() * _BITS_PER_KEY // _BITMAP_BITS + 1, max_bitmaps)
        bucket, bit_position = _bitmap_position(key, n_bitmaps)
        bitmaps_df = df.groupBy(bucket.alias("number")).agg(
            bitmap_construct_agg(bit_position).alias("bits")
        )
        return cls(key, n_bitmaps, stage(bitmaps_df))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Each result scans ``df`` once."""
        bucket, bit_position = _bitmap_position(df[self.key], self.size)
        byte = substring(self.bitmaps["bits"], shiftright(bit_position, 3) + 1, 1)
        might_match = getbit(
            conv(F.hex(byte), 16, 10).cast("int"), bit_position % 8
        ).eqNullSafe(1)
        joined_df = df.join(
            broadcast(self.bitmaps), bucket == self.bitmaps["number"], "left"
        )
        return joined_df.filter(might_match).select(df["*"]), joined_df.filter(
            ~might_match
        ).select(df["*"])


def _bitmap_position(key: Column | str, n_bitmaps: int) -> tuple[Column, Column]:
    """Return the bitmap bucket number and bit position for a key."""
    key_hash = xxhash64(key)
    return shiftrightunsigned(key_hash, 32) % n_bitmaps, key_hash.bitwiseAND(
        _BITMAP_BITS - 1
    ).cast("int")
