"""Maintenance jobs for master data, journals and the materialized budget summary."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from closebook.functions.times import timestamp_ntz_literal
from closebook.ledger import Ledger
from closebook.operators import audit, history, journals, posting, reporting
from closebook.operators.journals import JOURNAL
from closebook.plans.partitions import PartitionSet
from closebook.plans.staging import stage
from closebook.run import Run
from closebook.schemas import BUDGET_ID, CENTERS, JOURNAL_LINES, JOURNALS
from closebook.sources.editing import cascade_delete
from closebook.sources.store import (
    Append,
    LedgerStore,
    Overwrite,
    ReplacePartitions,
    retry_on_conflict,
)

CENTER_HISTORY = "cost_center_history"
DISPLACED_CENTERS = "cost_center_displaced"
BUDGET_SUMMARY = "budget_summary"
AUDITS = {
    "audit_duplicate_key": audit.find_duplicate_keys,
    "audit_dangling_reference": audit.find_dangling_references,
    "audit_failed_check": audit.find_failed_checks,
}


def rebuild_center_history(store: LedgerStore, changes: DataFrame) -> DataFrame:
    """Rebuild the version history of all cost centers from the full change feed."""
    store.commit(
        Overwrite(CENTER_HISTORY, history.get_versions(history.build_timeline(changes)))
    )
    return store.table(CENTER_HISTORY)


def merge_center_changes(store: LedgerStore, changes: DataFrame) -> DataFrame:
    """Merge the change feed into the cost center master table and archive the superseded rows."""
    merged = history.merge_changes(store.ledger.centers, changes)
    store.commit(
        Overwrite(CENTERS.name, merged.centers),
        Append(DISPLACED_CENTERS, merged.displaced),
    )
    return merged.centers


def refresh_summary(
    store: LedgerStore, cutoff: datetime | None = None, run: Run | None = None
) -> DataFrame:
    """Incrementally refresh the summary for budgets changed or deleted since the last refresh.

    Changes are detected from the store's commit history, regardless of line timestamps. A master data change
    affects a budget if it alters a label or whether a line's foreign key resolves. Lines modified at
    or after ``cutoff`` are deferred to the next refresh. Each row is tagged with the id of the run that wrote it.
    """
    ledger = store.ledger
    progress = {"version": store.version, "cutoff": cutoff and cutoff.isoformat()}
    stale_partitions = PartitionSet.of(_find_stale_budgets(store, ledger), BUDGET_ID)
    lines = ledger.lines.filter(stale_partitions.condition)
    if cutoff is not None:
        lines = lines.filter(
            col("last_modified_date_time") < timestamp_ntz_literal(cutoff)
        )
    summary = (run or Run()).tag(
        reporting.build_budget_summary(ledger.with_lines(lines))
    )
    store.commit(
        ReplacePartitions(BUDGET_SUMMARY, summary, stale_partitions),
        progress={BUDGET_SUMMARY: progress},
    )
    return store.table(BUDGET_SUMMARY)


def refresh_journal_totals(store: LedgerStore) -> DataFrame:
    """Recompute each journal's stored totals from its lines. Returns the journals that were stale or are unbalanced.

    Retries if lines are added concurrently. The job fails if a total overflows its column.
    """

    def attempt_refresh() -> DataFrame:
        snapshot = store.snapshot(JOURNALS, JOURNAL_LINES)
        headers = snapshot.ledger.journals
        discrepancies = stage(
            journals.with_line_totals(headers, snapshot.ledger.journal_lines)
            .filter("was_stale OR NOT is_balanced")
            .select(
                JOURNAL,
                "line_count",
                "line_debits",
                "line_credits",
                "is_balanced",
                "was_stale",
            )
        )
        posting.check_totals_overflow(discrepancies, "line_debits", "line_credits")
        totals = {
            f"total_{side}": coalesce(f"line_{side}", f"total_{side}")
            for side in ("debits", "credits")
        }
        refreshed = headers.join(discrepancies, JOURNAL, "left").withColumns(totals)
        store.commit(Overwrite(JOURNALS.name, refreshed), judged_by=snapshot)
        return discrepancies

    return retry_on_conflict(attempt_refresh)


def purge_journals(store: LedgerStore, status: str = "REJECTED") -> None:
    """Delete journals with the given status and their lines. Only files with matching rows are rewritten."""
    snapshot = store.snapshot(JOURNALS, JOURNAL_LINES)
    ids_to_delete = stage(
        snapshot.ledger.journals.filter(col("status_code") == status).select(JOURNAL)
    )
    if changes := cascade_delete(store, ids_to_delete, JOURNALS, JOURNAL_LINES):
        store.commit(*changes, judged_by=snapshot)


def audit_ledger(store: LedgerStore) -> DataFrame:
    """Run all ``AUDITS`` and overwrite the previous findings. Returns the finding count per audit and table."""
    ledger = store.ledger
    store.commit(
        *(Overwrite(name, audit_fn(ledger)) for name, audit_fn in AUDITS.items())
    )
    findings = (
        store.table(name).select(lit(name).alias("audit"), "table_name")
        for name in AUDITS
    )
    return reduce(DataFrame.union, findings).groupBy("audit", "table_name").count()


def _find_stale_budgets(store: LedgerStore, ledger: Ledger) -> DataFrame:
    """Return the ids of budgets whose stored summary is missing or out of date."""
    last_refresh = store.progress(BUDGET_SUMMARY)
    stale_ids = ledger.budgets.select(BUDGET_ID)
    if last_refresh is None:
        return stale_ids
    summary = store.table(BUDGET_SUMMARY)
    changed_ids = store.budgets_changed_since(last_refresh["version"])
    if changed_ids is not None:
        stale_ids = stale_ids.filter(col(BUDGET_ID).isin(changed_ids))
        if store.changed_since(
            last_refresh["version"],
            [table.name for table in reporting.SUMMARY_MASTER_TABLES],
        ):
            stale_ids = stale_ids.union(
                reporting.find_periods_with_stale_labels(summary, ledger).select(
                    BUDGET_ID
                )
            )
            stale_ids = stale_ids.union(
                reporting.find_line_count_mismatches(summary, ledger)
            )
    if last_refresh["cutoff"] is not None:
        was_deferred = col("last_modified_date_time") >= timestamp_ntz_literal(
            datetime.fromisoformat(last_refresh["cutoff"])
        )
        stale_ids = stale_ids.union(ledger.lines.filter(was_deferred).select(BUDGET_ID))
    return stale_ids.union(
        summary.select(BUDGET_ID)
        .distinct()
        .join(ledger.budgets, BUDGET_ID, "left_anti")
    )
