"""Batch and streaming readers for Parquet tables with declared schemas."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit

from closebook.schemas import TableSpec


def table_path(folder: str, table: TableSpec) -> str:
    """Return the path of ``table`` under ``folder``. It may be a single file or a folder of files."""
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    """Read a table with its declared schema, without schema inference."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def read_checked_table(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    """Like ``read_table``, but raise if a declared column is missing or has a different type."""
    table.require_schema(spark.read.parquet(table_path(folder, table)).schema)
    return read_table(spark, folder, table)


def stream_table(
    spark: SparkSession,
    input_path: str,
    table: TableSpec,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_path`` and its subfolders using the declared schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_path)


def create_single_row_df(
    spark: SparkSession, record: Mapping, schema: str
) -> DataFrame:
    """Create a single-row DataFrame from a nested record, such as a job's run summary."""
    parsed = from_json(lit(json.dumps(record)), schema, {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(array(parsed)))
