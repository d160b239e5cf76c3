"""Partition filters for pruned reads and selective overwrites."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from closebook.plans.joins import skew_join

MAX_FILTER_PARTITIONS = 4096


@dataclass(frozen=True)
class PartitionSet:
    """A set of id tuples for the given partition columns. Its size is bounded by the table's partition count."""

    columns: tuple[str, ...]
    values: frozenset[tuple[int, ...]]

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> PartitionSet:
        """Collect the partition values of rows that are stored or about to be. For other rows, use ``prune_partitions``."""
        return cls(
            columns,
            frozenset(map(tuple, rows.select(*columns).dropna().distinct().collect())),
        )

    @property
    def condition(self) -> Column:
        """A predicate matching rows in these partitions. Supports partition pruning and Parquet row group skipping."""
        if not self.values:
            return lit(False)
        predicates = [
            f"{column} IN ({', '.join(f'{value}L' for value in sorted(set(values)))})"
            for column, values in zip(
                self.columns, zip(*self.values, strict=True), strict=True
            )
        ]
        if len(self.columns) > 1:
            composite_keys = ", ".join(
                f"'{'/'.join(map(str, value))}'" for value in sorted(self.values)
            )
            predicates.append(
                f"concat_ws('/', {', '.join(self.columns)}) IN ({composite_keys})"
            )
        return expr(" AND ".join(predicates))


def prune_partitions(
    table: DataFrame,
    rows: DataFrame,
    *columns: str,
    max_partitions: int = MAX_FILTER_PARTITIONS,
) -> DataFrame:
    """Filter ``table`` to the partitions referenced by ``rows``.

    Up to ``max_partitions`` distinct keys are collected into a partition filter. External input can contain any
    number of ids, so above that limit a semi join is used instead of collecting them all to the driver.
    """
    partition_keys = rows.select(*columns).dropna().distinct()
    collected_keys = partition_keys.limit(max_partitions + 1).collect()
    if len(collected_keys) > max_partitions:
        return skew_join(table, partition_keys, list(columns), "left_semi")
    return table.filter(
        PartitionSet(columns, frozenset(map(tuple, collected_keys))).condition
    )
