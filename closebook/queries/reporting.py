"""Summary and variance queries for all budgets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from closebook.jobs import upkeep
from closebook.ledger import Ledger
from closebook.operators import closing, reporting
from closebook.plans.staging import stage
from closebook.queries.common import (
    REPORTING_DATE,
    unique_function_name,
    create_store,
    create_reporting_run,
)
from closebook.schemas import BUDGET_ID, CELL_KEY, LINES, PERIOD_ID
from closebook.sources.tables import read_table
from closebook.sql_functions import register_compare_budgets

START_OF_MONTH = datetime(2026, 6, 1)


def budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum budget lines by budget, account, cost center and period, and add reporting labels."""
    return reporting.build_budget_summary(Ledger.from_parquet(spark, data_dir))


def refresh_budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary as of the start of the month, then incrementally refresh the budgets changed since."""
    store = create_store(spark, data_dir, "summary")
    run = create_reporting_run()
    upkeep.refresh_summary(store, cutoff=START_OF_MONTH)
    was_refreshed = (col("run_id") == run.run_id).alias("was_refreshed")
    return upkeep.refresh_summary(store, run=run).select(
        *CELL_KEY, "total_final_amount", "line_item_count", was_refreshed
    )


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each budget with its base budget by account, cost center and period, and flag large variances."""
    return reporting.compute_variance(Ledger.from_parquet(spark, data_dir))


def sql_compare_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reporting-year expenses via SQL between the active budget and each other budget spanning the reporting date."""
    ledger = Ledger.from_parquet(spark, data_dir)
    function_name = unique_function_name("compare_budgets")
    register_compare_budgets(ledger, function_name)
    is_current = lit(REPORTING_DATE).between(
        col("period_start_date"), col("period_end_date")
    )
    active_budget = closing.get_active_budgets(
        ledger.periods.filter(is_current).orderBy(PERIOD_ID).limit(1), ledger.budgets
    )
    budget_pairs = (
        ledger.budgets.withColumn(
            "base", active_budget.select(struct(PERIOD_ID, BUDGET_ID)).scalar()
        )
        .filter(
            f"base.{PERIOD_ID} BETWEEN start_period_id AND end_period_id AND {BUDGET_ID} != base.{BUDGET_ID}"
        )
        .selectExpr(f"base.{BUDGET_ID} AS base_id", f"{BUDGET_ID} AS rival_id")
    )
    call_sql = f"{function_name}(base_id, rival_id, in_year => {REPORTING_DATE.year}, of_type => 'X', threshold => 10)"
    return spark.sql(
        f"SELECT compared.* FROM {{rivals}}, LATERAL {call_sql} compared",
        rivals=stage(budget_pairs),
    )


def variance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up variances through the cost center hierarchy so that each manager sees totals for their subtree."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return reporting.roll_up_variances(
        reporting.compute_variance(ledger), ledger.centers
    )


def top_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten account and cost center combinations with the largest variances per budget and entity."""
    return reporting.get_top_variances(budget_variance(spark, data_dir))


def approx_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of line amounts per budget and account."""
    return reporting.estimate_amount_percentiles(read_table(spark, data_dir, LINES))


def approx_budget_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of budgeted cost centers and series, per period and per budget."""
    return reporting.estimate_planning_coverage(read_table(spark, data_dir, LINES))
