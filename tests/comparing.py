"""Helpers for comparing Spark results with their reference SQL, row by row."""

import math
import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from closebook.sources.tables import table_path
from tests.rows import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS.values():
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{table_path(data_dir, table)}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as the SQL result, comparing doubles with a tolerance."""
    columns, expected = run_sql(statement, data_dir)
    assert result.columns == columns
    actual = list(
        zip(*(column.to_pylist() for column in result.toArrow().columns), strict=True)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def read_expected_schemas(folder: Path) -> dict[str, str]:
    """The names and types of the columns that each query returns, as listed in a folder's ``result_columns.txt``."""
    return dict(
        line.split(": ")
        for line in (folder / "result_columns.txt").read_text().splitlines()
    )


def format_schema(df: DataFrame) -> str:
    """Return the column names and types in the format used by ``read_expected_schemas``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each hash-partitioned shuffle, in plan order."""
    return [
        int(count)
        for count in re.findall(
            r"Arguments: hashpartitioning\(.*, (\d+)\), [A-Z_]+,",
            get_formatted_plan(df),
        )
    ]


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        () if value is None or isinstance(value, float) else (value,) for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
