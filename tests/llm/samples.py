"""Small datasets for the corpus tests. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import closebook.llm

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "identity row score matches words keeper fingerprint stretches key count content page payload".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "word",
    "  two  words  ",
    "Ünïcödé ΣΊΣΥΦΟΣ İ 日本語のテキスト 🙂👩‍👩‍👧 ▁mark",
    "no break em\u0085next\x1cfile \x00nul",
    "x" * 5000,
]


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns to test for column name collisions."""
    rows = table(spark, rows, doc_id=pa.int64(), text=pa.string())
    extra_columns = [
        f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    ]
    return rows.repartition(partitions).selectExpr("*", *extra_columns)


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return documents covering edge-case texts, a duplicate row, a duplicate ID with different text and a null ID."""
    duplicate = (first_id + 100, "a row that comes twice")
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate,
        duplicate,
        (duplicate[0], "same id"),
        (None, "no id"),
    ]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def split_ascii_words(text: str | None, lower: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_reference_sql(name: str, folder: str) -> list[tuple]:
    """Run the named reference query in DuckDB against the documents in ``folder`` and return the sorted rows."""
    statement = (
        Path(closebook.llm.__file__).parent / "sql" / f"{name}.sql"
    ).read_text()
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{folder}/documents.parquet')"
        )
        return sorted_rows(connection.sql(statement).fetchall())
