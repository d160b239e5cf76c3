"""Journal and period close queries."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from closebook.jobs import close, imports, journal_posting, reversals, upkeep
from closebook.ledger import Ledger
from closebook.operators import calendar, closing, journals, reporting, statements
from closebook.queries.common import (
    REPORTING_DATE,
    create_store,
    create_reporting_run,
    map_new_budgets_to_source_ids,
)
from closebook.run import Run
from closebook.schemas import BUDGET_ID, IMPORT_ROWS, PERIOD_ID
from closebook.sources.store import LedgerStore
from closebook.sources.tables import read_checked_table

CONTROLLER_ID = 1

_STEP_METRIC_COLUMNS = ["step_status", "row_count", "amount"]


def journal_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and write all journal totals, and return the journals that were stale or are unbalanced."""
    return upkeep.refresh_journal_totals(create_store(spark, data_dir, "journals"))


def journal_posting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each journal's posting date to a period and flag journals booked to a different one."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return journals.resolve_posting_periods(ledger.journals, ledger.periods)


def purge_rejected_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rejected journals and their lines, and summarize the remaining journals."""
    store = create_store(spark, data_dir, "journals")
    upkeep.purge_journals(store)
    ledger = store.ledger
    return journals.summarize_journals(ledger.journals, ledger.journal_lines)


def post_approved_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post approved journals at the start of the reporting date and report why the others were not posted."""
    run = Run(at=datetime.combine(REPORTING_DATE, time()), user_id=CONTROLLER_ID)
    return journal_posting.post_approved_journals(
        create_store(spark, data_dir, "journals"), run=run
    )


def reverse_due_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a reversal for every posted auto-reversing journal and report those that cannot be reversed."""
    return reversals.reverse_due_journals(
        create_store(spark, data_dir, "journals"), create_reporting_run()
    )


def entity_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each entity's budget and posted journals through the chart of accounts, per period and year to date."""
    return statements.build_entity_statements(Ledger.from_parquet(spark, data_dir))


def budget_with_posted_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute budget balances adjusted for posted journals."""
    return journals.compute_adjusted_balances(Ledger.from_parquet(spark, data_dir))


def close_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-close validation findings for each period in use and each close type."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return closing.findings(
        ledger,
        ledger.periods.select(PERIOD_ID).union(ledger.journals.select(PERIOD_ID)),
    )


def active_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active budget and its planned amount for each period."""
    return closing.compute_planned_amounts(Ledger.from_parquet(spark, data_dir))


def close_period_soft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-close the earliest open period and return the step metrics from the close report."""
    return _close_next_period(create_store(spark, data_dir, "close")).select(
        "step_number", *_STEP_METRIC_COLUMNS
    )


def close_two_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close two consecutive periods, importing the staged rows in between, and return the steps of both closes."""
    store = create_store(spark, data_dir, "close")
    first_close = _close_next_period(store).selectExpr("1 AS close_number", "*")
    imports.import_rows(
        store,
        read_checked_table(spark, data_dir, IMPORT_ROWS),
        run=create_reporting_run(),
    )
    return first_close.union(_close_next_period(store).selectExpr("2", "*"))


def close_period_hard_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause a hard close after allocation, resume it from persisted state only, and return totals per budget."""
    store = create_store(spark, data_dir, "close")
    run = create_reporting_run()
    ledger_before = store.ledger
    period_id = calendar.get_earliest_open_period(ledger_before.periods)
    if period_id is not None:
        settings = close.CloseSettings(closing.CloseType.HARD)
        close.close_period(
            store, period_id, settings, run, pause_after=close.Step.ALLOCATE
        )
        store = LedgerStore(spark, store.folder)
        close.close_period(store, period_id, settings, run)

    ledger_after = store.ledger
    journal_counts = ledger_after.journals.groupBy(BUDGET_ID).agg(
        expr("count(*) AS journal_count")
    )
    totals = reporting.with_budget_totals(
        ledger_after.budgets, ledger_after.lines
    ).join(journal_counts, BUDGET_ID, "left")
    return map_new_budgets_to_source_ids(
        totals.fillna(0, ["journal_count"]), ledger_before.budgets
    ).select(
        BUDGET_ID,
        "is_new",
        "status_code",
        "line_count",
        "allocated_lines",
        "journal_count",
        "total_amount",
    )


def close_periods_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the final close and report which periods are eligible and what blocks the others."""
    return close.dry_run_final_closes(
        create_store(spark, data_dir, "close"), create_reporting_run()
    )


def _close_next_period(store: LedgerStore) -> DataFrame:
    """Soft-close the earliest open period, if any, and read its steps from the close report."""
    ledger, run = store.ledger, create_reporting_run()
    period_id = calendar.get_earliest_open_period(ledger.periods)
    if period_id is None:
        report = store.spark.createDataFrame([], close.REPORT_SCHEMA)
    else:
        close.close_period(store, period_id, run=run)
        report = store.table(close.REPORT).filter(col("run_id") == run.run_id)
    return report.selectExpr("*", "inline(steps)").selectExpr(
        "step_number",
        PERIOD_ID,
        f"active_budget_id AS {BUDGET_ID}",
        *_STEP_METRIC_COLUMNS,
        "IF(step_number = 1, ifnull(array_max(findings.pending_journals), 0), NULL) AS pending_journals",
    )
