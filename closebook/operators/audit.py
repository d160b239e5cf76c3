"""Data quality checks for the constraints declared in ``closebook.schemas``."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closebook.ledger import Ledger
from closebook.schemas import LEDGER_TABLES, TableSpec

_ALL_TABLES = tuple(LEDGER_TABLES.values())


def find_duplicate_keys(
    ledger: Ledger, tables: Iterable[TableSpec] = _ALL_TABLES
) -> DataFrame:
    """Return the row count and the lowest and highest id for each duplicate business key."""
    return _union_all(
        ledger.table(table)
        .filter(table.business_key_scope)
        .groupBy(*table.business_key)
        .agg(
            expr(f"min({table.id_column}) AS first_id"),
            expr(f"max({table.id_column}) AS last_id"),
            expr("count(*) AS row_count"),
        )
        .filter("row_count > 1")
        .selectExpr(f"'{table.name}' AS table_name", "first_id", "last_id", "row_count")
        for table in tables
    )


def find_dangling_references(
    ledger: Ledger, tables: Iterable[TableSpec] = _ALL_TABLES
) -> DataFrame:
    """Return non-null foreign keys with no matching row in the referenced table."""
    return _union_all(
        ledger.table(table)
        .filter(f"{column} IS NOT NULL")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS row_id",
            f"'{column}' AS column_name",
            f"{column} AS missing_id",
        )
        .join(
            _known_ids(ledger, LEDGER_TABLES[referenced_table]),
            expr("missing_id = known_id"),
            "left_anti",
        )
        for table in tables
        for column, referenced_table in table.references.items()
    )


def find_failed_checks(
    ledger: Ledger, tables: Iterable[TableSpec] = _ALL_TABLES
) -> DataFrame:
    """Return one row per check constraint violation. A check that evaluates to null counts as a failure."""

    def evaluate_checks(table: TableSpec) -> DataFrame:
        check_exprs = ", ".join(
            f"IF({condition}, NULL, '{name}')"
            for name, condition in table.checks.items()
        )
        return ledger.table(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS row_id",
            f"explode(array({check_exprs})) AS check_name",
        )

    return _union_all(
        evaluate_checks(table) for table in tables if table.checks
    ).filter("check_name IS NOT NULL")


def check_table_integrity(
    ledger: Ledger, tables: Iterable[TableSpec] = _ALL_TABLES
) -> DataFrame:
    """Check each table for unique ids and non-null required columns, which all operators rely on.

    ``repeated_ids`` counts the rows beyond the first for each id, and ``incomplete_rows`` counts rows with
    a null in a required column. Both should be 0.
    """

    def count_violations(table: TableSpec) -> DataFrame:
        has_missing_value = " OR ".join(
            f"{column.name} IS NULL" for column in table.schema if not column.nullable
        )
        return ledger.table(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count({table.id_column}) - count(DISTINCT {table.id_column}) AS repeated_ids",
            f"count_if({has_missing_value}) AS incomplete_rows",
        )

    return _union_all(map(count_violations, tables))


def compute_line_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute a SHA-256 hash per line and classify its stored final amount as MISSING, STALE or CURRENT.

    The hash excludes the budget id so that identical lines can be matched across budget versions.
    """
    expected_amount = "original_amount + adjusted_amount"
    return lines.selectExpr(
        "budget_line_item_id",
        f"CASE WHEN final_amount IS NULL THEN 'MISSING' WHEN final_amount != {expected_amount} THEN 'STALE'"
        " ELSE 'CURRENT' END AS final_state",
        f"sha2(concat_ws('|', gl_account_id, cost_center_id, fiscal_period_id, {expected_amount}), 256) AS row_hash",
    )


def _known_ids(ledger: Ledger, table: TableSpec) -> DataFrame:
    return ledger.table(table).selectExpr(f"{table.id_column} AS known_id")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
