"""Helpers for reading a document table and filtering it by operator results.

A document table has ``doc_id`` and ``text`` columns. Operators read only those two, so other columns may have any
name. Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.

Ids are expected, but not required, to be unique. Cross-document operations use ``identity``, a composite key of
the id and a hash of the text, so rows with duplicate or null ids are still evaluated on their own text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

IDENTITY_TYPE = "struct<unnamed: boolean, doc_id: bigint, variant: bigint>"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``."""
    return docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))


def select_texts_with_identity(docs: DataFrame) -> DataFrame:
    """Select ``identity`` and sanitized ``text``. Identities are never null, and sort by id with null ids last."""
    return docs.select(_identity(), sanitize_text("text").alias("text"))


def select_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each matching ``identity`` in ``identities``."""
    return (
        _pack_rows(docs)
        .join(identities, "identity", "left_semi")
        .dropDuplicates(["identity"])
        .select("row.*")
    )


def drop_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all columns, whose ``identity`` is not in ``identities``."""
    return _pack_rows(docs).join(identities, "identity", "left_anti").select("row.*")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _identity() -> Column:
    doc_id = col("doc_id").cast("long")
    # Match the exact type read back from Parquet, so joins need no cast and the next step can reuse their shuffle.
    return (
        struct(doc_id.isNull(), doc_id, xxhash64(sanitize_text("text")))
        .cast(IDENTITY_TYPE)
        .alias("identity")
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(_identity(), struct("*").alias("row"))
