"""Shared helpers for the predefined queries."""

import uuid
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from closebook.plans.staging import new_shared_path
from closebook.run import Run
from closebook.schemas import BUDGET_ID
from closebook.sources.store import LedgerStore

REPORTING_DATE = date(2026, 6, 30)


def create_reporting_run() -> Run:
    """Create a run timestamped at the end of the reporting date."""
    return Run(at=datetime.combine(REPORTING_DATE, time(23, 59, 59)))


def create_store(spark: SparkSession, data_dir: str, prefix: str) -> LedgerStore:
    """Create an isolated store for one query, seeded with the tables in ``data_dir``."""
    return LedgerStore(spark, new_shared_path(spark, prefix), seed=data_dir)


def unique_function_name(prefix: str) -> str:
    """Generate a unique SQL function name to avoid replacing another function in the session."""
    return f"{prefix}_{uuid.uuid4().hex}"


def map_new_budgets_to_source_ids(
    budgets: DataFrame, existing_budgets: DataFrame
) -> DataFrame:
    """Flag the budget headers added by a job with ``is_new`` and replace their ids with their source budget ids."""
    existing_ids = existing_budgets.selectExpr(BUDGET_ID, "false AS is_new")
    flagged = budgets.join(existing_ids, BUDGET_ID, "left").fillna(True, ["is_new"])
    return flagged.withColumn(
        BUDGET_ID, expr(f"IF(is_new, base_budget_header_id, {BUDGET_ID})")
    )
