"""Ledger data quality and migration queries."""

from pyspark.sql import DataFrame, SparkSession

from closebook.jobs import migration
from closebook.ledger import Ledger
from closebook.operators import audit
from closebook.plans.staging import new_shared_path
from closebook.schemas import LINES
from closebook.sources.store import LedgerStore
from closebook.sources.tables import read_table


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in each ledger table."""
    return audit.find_duplicate_keys(Ledger.from_parquet(spark, data_dir))


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations across all foreign keys in the ledger."""
    return audit.find_dangling_references(Ledger.from_parquet(spark, data_dir))


def audit_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with missing or out-of-range values."""
    return audit.find_failed_checks(Ledger.from_parquet(spark, data_dir))


def audit_table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table with a duplicate ID or a null in a required column."""
    return audit.check_table_integrity(Ledger.from_parquet(spark, data_dir))


def budget_line_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hash of each budget line and validate its stored final amount."""
    return audit.compute_line_fingerprints(read_table(spark, data_dir, LINES))


def migrate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the ledger into an empty store and verify the copy using control totals."""
    return migration.migrate(
        LedgerStore(spark, new_shared_path(spark, "migration")), data_dir
    )
