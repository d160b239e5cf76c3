"""Key-based lookup of a table's rows and their source files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name, spark_partition_id

from closebook.plans.joins import skew_join

SOURCE_FILE_COLUMN = "source_file"

_MAX_KEY_RANGES = 32


@dataclass(frozen=True)
class FileSelection:
    """A table's selected files (``chosen``) and its full set of files (``every``)."""

    chosen: frozenset[str]
    every: frozenset[str]

    @classmethod
    def of(cls, table: DataFrame, matched_rows: DataFrame) -> FileSelection:
        """Select the source files of the rows returned by ``find_rows_with_source_file``."""
        selected_files = frozenset(
            row[SOURCE_FILE_COLUMN]
            for row in matched_rows.select(SOURCE_FILE_COLUMN).distinct().collect()
        )
        return cls(selected_files, frozenset(table.inputFiles()))


def build_key_range_filter(keys: DataFrame) -> Column:
    """Build a filter of a few ranges covering all ids in the single column of ``keys``, for Parquet predicate pushdown."""
    [key] = keys.columns
    partitioned_keys = keys.dropna().distinct().repartitionByRange(_MAX_KEY_RANGES, key)
    ranges = (
        partitioned_keys.groupBy(spark_partition_id())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return expr(
        " OR ".join(
            f"{key} BETWEEN {low}L AND {high}L" for _, low, high in sorted(ranges)
        )
        or "false"
    )


def find_rows_with_source_file(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a stored table that match ``keys``, with their file path in ``SOURCE_FILE_COLUMN``.

    Row groups outside the key ranges are skipped, so a child table can be pruned by its parent keys.
    """
    candidates = table.filter(build_key_range_filter(keys)).withColumn(
        SOURCE_FILE_COLUMN, input_file_name()
    )
    return skew_join(candidates, keys.distinct(), keys.columns, "left_semi")
