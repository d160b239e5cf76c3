"""Helpers for running this package's Python code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import closebook
from closebook.llm.arrays import batch_slices
from closebook.llm.corpus import IDENTITY_TYPE
from closebook.plans.staging import get_shared_folder
from closebook.sources.folders import TemporaryFolder

IDENTITY_FIELD = f"identity {IDENTITY_TYPE}"

# Keep batches small: intermediate arrays can be up to 100 times the size of the input text.
_BATCH_BYTES = 2 << 20
_ROW_BYTES = 512
_ROWS_PER_SLICE = 256

Columns = Mapping[str, Any]


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to Arrow array, NumPy array or list."""
    distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                arrow_schema,
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows with about ``batch_bytes`` of ``text`` each, to bound memory use."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), batch_bytes
            ):
                yield func(batch[row_slice])

    return map_arrow_batches(df, process_batches, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield the rows of Arrow batches as dictionaries, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def to_column_batches(
    rows: Iterable[dict[str, Any]], payload_col: str
) -> Iterator[Columns]:
    """Buffer rows into columnar batches, flushing when the size estimated from ``payload_col`` reaches the limit."""
    buffer: list[dict[str, Any]] = []
    buffer_size = 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[payload_col]) + _ROW_BYTES
        if buffer_size >= _BATCH_BYTES:
            yield _rows_to_columns(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield _rows_to_columns(buffer)


def distribute_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors once per application, so it need not be installed on them."""
    _add_library_archive(spark.sparkContext, get_shared_folder(spark))


@cache
def _add_library_archive(context: SparkContext, parent: str) -> None:
    package = Path(closebook.__file__).parent
    if not package.is_dir():
        return  # Already running from an archive submitted with the application.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = TemporaryFolder(SparkSession(context), parent)
    archive_name = f"{package.name}-{folder.path.rpartition('-')[2]}.zip"
    folder.publish(archive_name, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{archive_name}")


def _rows_to_columns(rows: list[dict[str, Any]]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
