"""Salt bucketing that co-locates related rows, assigns ids and balances writes in a single shuffle.

Table partitions are mapped to consecutive row ranges and split into evenly sized buckets (the ``stripe`` column), so
small partitions share a task and large ones span several. A row's offset within its partition is a hash of its key.
Buckets and ids are therefore deterministic, and a retried task assigns the same ids without any staging.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from closebook.plans.ordering import ROW_INDEX_IN_PARTITION
from closebook.plans.partitions import PartitionSet

MOST_ROWS = 1 << 20
MIN_BUCKET_ROWS = 1 << 13

# Opening a file costs about as much as writing this many rows.
_ROWS_PER_FILE = 2000


@dataclass(frozen=True)
class SaltBuckets:
    """A layout of ``count`` buckets of about ``rows`` rows each. ``extents`` has the row range of each of ``partitions``."""

    partitions: PartitionSet
    extents: DataFrame
    count: int
    rows: int

    @classmethod
    def of(cls, sizes: DataFrame) -> SaltBuckets:
        """Plan buckets from each partition's ids and estimated row ``count``. Bad estimates only affect performance.

        Buckets are sized to fill whole waves of tasks, so that most cores do not sit idle during the last wave.
        """
        spark = sizes.sparkSession
        columns = tuple(name for name in sizes.columns if name != "count")
        estimates = (
            sizes.selectExpr(*columns, "count AS extent")
            .toArrow()
            .sort_by([(c, "ascending") for c in columns])
        )
        offsets = np.cumsum([0, *(estimates["extent"].to_numpy() + _ROWS_PER_FILE)])
        total_rows = int(offsets[-1])
        num_cores = spark.sparkContext.defaultParallelism
        num_waves = total_rows // (num_cores * MOST_ROWS) + 1
        rows_per_bucket = min(
            max(total_rows // (num_cores * num_waves) + 1, MIN_BUCKET_ROWS), MOST_ROWS
        )
        partitions = PartitionSet(
            columns,
            frozenset(
                zip(*(estimates[name].to_pylist() for name in columns), strict=True)
            ),
        )
        extents = spark.createDataFrame(
            estimates.append_column("extent_start", [offsets[:-1]])
        )
        return cls(
            partitions, extents, total_rows // rows_per_bucket + 1, rows_per_bucket
        )

    def deal(self, rows: DataFrame, *key: str) -> DataFrame:
        """Repartition rows by the bucket id that ``place`` assigns."""
        return self.place(rows, *key).repartitionById(self.count, "stripe")

    def place(self, rows: DataFrame, *key: str) -> DataFrame:
        """Add each row's bucket id as ``stripe``. Rows with the same table partition and ``key`` share a bucket."""
        # The extents are safe to broadcast: they are built on the driver and have one row per table partition.
        joined = rows.join(
            broadcast(self.extents), list(self.partitions.columns), "left"
        )
        key_hash = f"xxhash64({', '.join(key)})"
        bucket_id = f"ifnull((extent_start + pmod({key_hash}, extent)) DIV {self.rows}, pmod({key_hash}, {self.count}))"
        return joined.selectExpr(*rows.columns, f"int({bucket_id}) AS stripe")

    def number(
        self, bucketed: DataFrame, name: str, order: Sequence[str], after: int
    ) -> DataFrame:
        """Sort each bucket by ``order``, which must be unique within it, and assign ids greater than ``after``.

        Ids are interleaved across buckets, so gaps occur only when bucket sizes differ.
        """
        sorted_rows = bucketed.sortWithinPartitions(*order)
        return sorted_rows.withColumn(
            name,
            expr(f"({ROW_INDEX_IN_PARTITION}) * {self.count} + stripe + {after + 1:d}"),
        )
