"""Tests for migration, audits and journal maintenance."""

import pyarrow.parquet as pq
import pytest

from closebook import Ledger, LedgerStore, Refused, Run
from closebook.errors import ControlTotalMismatchError, SchemaMismatchError
from closebook.jobs import migration, reversals, upkeep
from closebook.operators import audit, reporting
from closebook.operators.allocation import targets
from closebook.schemas import (
    BUDGET_ID,
    BUDGETS,
    CENTERS,
    JOURNAL_LINES,
    JOURNALS,
    PERIOD_ID,
    PERIODS,
)
from closebook.sources.store import Append, Overwrite
from closebook.sources.tables import table_path
from tests.rows import (
    budget,
    cost_center,
    journal,
    journal_line,
    budget_line,
    period,
    allocation_rule,
    make_company_tables,
    values,
)
from tests.stopping import crash_after_commits
from tests.watching import inject_concurrent_job


def test_migration_is_idempotent_and_preserves_allocation_targets(
    spark, sample_data, tmp_path
):
    source_dir = str(sample_data / "sf0.01")
    store = LedgerStore(spark, tmp_path)
    assert values(migration.migrate(store, source_dir)) == values(
        migration.migrate(store, source_dir)
    )

    source_rules_df = Ledger.from_parquet(spark, source_dir).rules
    migrated_rules_df = store.ledger.rules
    json_targets_df = targets.parse_json_targets(source_rules_df)
    xml_targets_df = targets.parse_xml_targets(source_rules_df).select(
        *json_targets_df.columns
    )
    assert values(targets.parse_json_targets(migrated_rules_df)) == values(
        json_targets_df.union(xml_targets_df)
    )
    assert targets.parse_xml_targets(migrated_rules_df).isEmpty()


def test_migration_rejects_schema_mismatch(spark, make_folder, tmp_path):
    source_dir = make_folder(**make_company_tables())
    path = table_path(source_dir, CENTERS)
    pq.write_table(pq.read_table(path).drop_columns("is_active"), path)
    with pytest.raises(
        SchemaMismatchError, match="is_active should be boolean but is missing"
    ):
        migration.migrate(LedgerStore(spark, tmp_path / "store"), source_dir)


def test_migration_does_not_commit_on_row_count_mismatch(
    spark, make_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        migration,
        "with_json_documents",
        lambda rules_df: rules_df.filter("allocation_rule_id = 1"),
    )
    store = LedgerStore(spark, tmp_path / "store")
    with pytest.raises(ControlTotalMismatchError, match="allocation_rule has 2 rows"):
        migration.migrate(
            store,
            make_folder(rules=[allocation_rule(1, 1, ""), allocation_rule(2, 1, "")]),
        )
    assert store.version == 0


def test_table_integrity_counts_duplicate_ids_and_nulls(make_ledger):
    ledger = make_ledger(
        centers=[
            cost_center(1),
            cost_center(1),
            cost_center(1),
            cost_center(2, code=None),
            cost_center(None),
        ]
    )
    assert values(audit.check_table_integrity(ledger).filter("row_count > 0")) == [
        ("cost_center", 5, 2, 2)
    ]


def test_refreshed_journal_totals_are_stored(make_store):
    lines = [journal_line(1, 5, 0), journal_line(1, 0, 4)]
    store = make_store(
        journals=[journal(1), journal(2, total_debits=3)], journal_lines=lines
    )
    assert values(upkeep.refresh_journal_totals(store), "was_stale") == [True, True]
    stored_totals = values(
        store.table(JOURNALS.name), "total_debits", "total_credits", "is_balanced"
    )
    assert stored_totals == [(0, 0, True), (5, 4, False)]
    assert values(upkeep.refresh_journal_totals(store), "journal_id", "was_stale") == [
        (1, False)
    ]


def test_refresh_journal_totals_includes_concurrently_appended_line(
    make_store, make_ledger
):
    store = make_store(journals=[journal(1)], journal_lines=[journal_line(1, 5, 0)])
    late_lines_df = make_ledger(journal_lines=[journal_line(1, 0, 5)]).journal_lines
    inject_concurrent_job(
        store,
        lambda other_store: other_store.commit(
            Append(JOURNAL_LINES.name, late_lines_df)
        ),
    )
    assert values(
        upkeep.refresh_journal_totals(store), "line_count", "is_balanced"
    ) == [(2, True)]
    assert values(store.ledger.journals, "total_debits", "total_credits") == [(5, 5)]


def test_refresh_journal_totals_rejects_header_total_overflow(make_store):
    store = make_store(
        journals=[journal(1)],
        journal_lines=[journal_line(1, 9 * 10**14, 0) for _ in range(2)],
    )
    with pytest.raises(Refused, match="journal 1 is too large"):
        upkeep.refresh_journal_totals(store)
    assert store.version == 0


def test_refresh_summary_recomputes_only_budgets_affected_by_dimension_changes(
    make_store, make_ledger
):
    center_period_by_budget = {1: (100, 1), 2: (110, 1), 3: (100, 2), 4: (100, 1)}
    lines = [
        budget_line(budget_id, 4000, *center_period, 5)
        for budget_id, center_period in center_period_by_budget.items()
    ]
    store = make_store(
        **make_company_tables(
            budgets=list(map(budget, center_period_by_budget)), lines=lines
        )
    )
    assert values(
        upkeep.refresh_summary(store, run=Run(run_id="first")), BUDGET_ID
    ) == [1, 2, 4]
    store.commit(
        Overwrite(
            BUDGETS.name,
            store.ledger.budgets.replace("Budget 1", "Plan", "budget_name"),
        ),
        Overwrite(
            CENTERS.name,
            store.ledger.centers.replace("Finance", "Treasury", "cost_center_name"),
        ),
        Append(PERIODS.name, make_ledger(periods=[period(2)]).periods),
    )
    summary_df = upkeep.refresh_summary(store, run=Run(run_id="second"))
    assert values(summary_df, BUDGET_ID, "run_id") == [
        (1, "second"),
        (2, "second"),
        (3, "second"),
        (4, "first"),
    ]
    expected_df = reporting.build_budget_summary(store.ledger)
    assert values(summary_df, *expected_df.columns) == values(expected_df)


def test_purge_journals_deletes_headers_and_lines_atomically(make_store):
    lines = [journal_line(journal_id, 1, 0) for journal_id in (1, 2, 3)]
    store = make_store(
        journals=[journal(1, "REJECTED"), journal(2, "rejected")], journal_lines=lines
    )

    def get_remaining_journal_ids():
        return values(store.ledger.journals, "journal_id"), values(
            store.ledger.journal_lines, "journal_id"
        )

    store = crash_after_commits(0, store, upkeep.purge_journals)
    assert get_remaining_journal_ids() == ([1, 2], [1, 2, 3])
    for _ in range(2):
        upkeep.purge_journals(store)
        assert get_remaining_journal_ids() == ([2], [2, 3])


def test_reverse_due_journals_is_idempotent_and_atomic(make_store):
    due_journals = [
        journal(journal_id, is_auto_reverse=True, reversal_period_id=journal_id)
        for journal_id in (1, 2, 3)
    ]
    lines = [
        journal_line(2, 5, 0),
        journal_line(2, 0, 4, gl_account_id=2),
        journal_line(1, 9, 0),
    ]
    store = make_store(
        periods=[period(1, is_closed=True), period(2)],
        journals=due_journals,
        journal_lines=lines,
    )
    store = crash_after_commits(0, store, reversals.reverse_due_journals)
    assert (store.ledger.journals.count(), store.ledger.journal_lines.count()) == (3, 3)

    outcomes = values(
        reversals.reverse_due_journals(store),
        "journal_id",
        "outcome",
        "reversal_journal_id",
    )
    assert outcomes == [
        (1, "PERIOD_CLOSED", None),
        (2, "REVERSED", 4),
        (3, "NO_PERIOD", None),
    ]
    assert values(reversals.reverse_due_journals(store), "journal_id") == [1, 3]
    ledger = store.ledger
    assert values(ledger.journals.filter("is_reversed"), "journal_id") == [2]
    reversal_header_df = ledger.journals.filter("reversed_from_journal_id = 2")
    assert values(
        reversal_header_df, "status_code", PERIOD_ID, "is_auto_reverse", "total_debits"
    ) == [("DRAFT", 2, False, 4)]
    reversal_lines_df = ledger.journal_lines.filter(
        "journal_id = 4 AND journal_line_id > 3"
    )
    assert values(
        reversal_lines_df, "gl_account_id", "debit_amount", "credit_amount"
    ) == [(1, 0, 5), (2, 4, 0)]
