"""Streaming tests. The `deliver` fixture restarts the query on every call and forces a replay of the last published batch."""

import shutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest

from closebook import LedgerStore
from closebook.jobs import upkeep
from closebook.operators import reporting
from closebook.schemas import (
    BUDGET_ID,
    BUDGETS,
    CENTER_ID,
    CENTER_CHANGES,
    LINES,
    PERIOD_ID,
)
from closebook.sources.store import Append
from closebook.sources.tables import read_table, stream_table, table_path
from closebook.streaming import history, imports, totals
from tests.comparing import get_formatted_plan
from tests.rows import (
    NOW,
    TABLE_SCHEMAS,
    account,
    change,
    file_line,
    import_row,
    journal,
    journal_line,
    budget_line,
    period,
    make_company_tables,
    values,
)
from tests.watching import open_concurrent_store, inject_concurrent_job, lock_period


@pytest.fixture
def deliver(spark, make_folder, tmp_path):
    def run_once(
        store: LedgerStore, start_query, **rows_by_table: list[dict]
    ) -> LedgerStore:
        folder = make_folder(**rows_by_table)
        for table_name in rows_by_table:
            (tmp_path / table_name).mkdir(exist_ok=True)
            shutil.copy(
                table_path(folder, TABLE_SCHEMAS[table_name]),
                tmp_path / table_name / f"{Path(folder).name}.parquet",
            )
        streams = [
            stream_table(spark, str(tmp_path / table_name), TABLE_SCHEMAS[table_name])
            for table_name in rows_by_table
        ]
        start_query(*streams, store, trigger={"availableNow": True}).awaitTermination()
        remove_last_checkpoint_commit(store)
        return LedgerStore(spark, store.folder)

    return run_once


@pytest.fixture
def running(spark, make_folder, tmp_path):
    """Return a context manager that runs a streaming query on one table and yields a function to send it a batch."""

    @contextmanager
    def run_stream(
        store: LedgerStore, start_query, table_name: str, **options
    ) -> Iterator[Callable[..., None]]:
        (source_dir := tmp_path / "inbox").mkdir()
        query = start_query(
            stream_table(spark, str(source_dir), TABLE_SCHEMAS[table_name]),
            store,
            **options,
        )

        def send_batch(*rows: dict) -> None:
            folder = make_folder(**{table_name: rows})
            Path(table_path(folder, TABLE_SCHEMAS[table_name])).rename(
                source_dir / Path(folder).name
            )
            query.processAllAvailable()

        try:
            yield send_batch
        finally:
            query.stop()

    return run_stream


@pytest.fixture
def reorganise(spark, make_folder):
    def merge_changes(store: LedgerStore, *changes: dict) -> None:
        upkeep.merge_center_changes(
            open_concurrent_store(store),
            read_table(spark, make_folder(changes=changes), CENTER_CHANGES),
        )

    return merge_changes


def remove_last_checkpoint_commit(store: LedgerStore) -> None:
    """Simulate a crash after a batch is published but before Spark records it in the checkpoint commit log."""
    last_commit = max(Path(store.folder).glob("_checkpoints/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_summary_accumulates_across_batches(make_store, deliver):
    store = make_store(**make_company_tables())
    store = deliver(
        store,
        totals.maintain_summary,
        lines=[budget_line(1, 4000, 100, 1, 5), budget_line(1, 4000, 110, 1, 1)],
    )
    assert values(store.table(totals.LIVE_SUMMARY), "total_final_amount") == [1, 5]
    store = deliver(
        store,
        totals.maintain_summary,
        lines=[budget_line(1, 4000, 100, 1, 7), budget_line(1, 4000, 999, 1, 1)],
    )
    summary = values(
        store.table(totals.LIVE_SUMMARY),
        "cost_center_name",
        "total_final_amount",
        "line_item_count",
    )
    assert summary == [("Corporate", 12, 2), ("Finance", 1, 1)]
    assert "Join" not in get_formatted_plan(store.table(totals.LIVE_SUMMARY))


def test_stream_tolerates_commits_from_other_jobs(
    spark, make_store, make_folder, tmp_path
):
    store = make_store(
        **make_company_tables(journals=[journal(1, "REJECTED"), journal(2)])
    )
    (source_dir := tmp_path / "inbox").mkdir()
    query = totals.maintain_summary(stream_table(spark, str(source_dir), LINES), store)
    try:
        for amount in (5, 7):
            Path(
                table_path(
                    make_folder(lines=[budget_line(1, 4000, 100, 1, amount)]), LINES
                )
            ).rename(source_dir / str(amount))
            query.processAllAvailable()
            upkeep.purge_journals(LedgerStore(spark, store.folder))
    finally:
        query.stop()
    reopened_store = LedgerStore(spark, store.folder)
    assert values(reopened_store.table(totals.LIVE_SUMMARY), "total_final_amount") == [
        12
    ]
    assert values(reopened_store.ledger.journals, "journal_id") == [2]


def test_intercompany_balances_keep_zeros(make_store, deliver):
    store = make_store(
        **make_company_tables(accounts=[account(8, partner=9), account(1)])
    )
    for amount in (5, -5):
        batch = [budget_line(1, 8, 100, 1, amount), budget_line(1, 1, 100, 1, 3)]
        store = deliver(store, totals.maintain_intercompany_balances, lines=batch)
    assert values(store.table(totals.INTERCOMPANY_BALANCES)) == [
        (1, "CC100", 8, 9, 0, 2)
    ]


def test_journal_lines_can_arrive_before_or_after_header(make_store, deliver):
    store = make_store()
    batches = [
        ([], [journal_line(1, 5, 0), journal_line(9, 1, 0)], []),
        (
            [journal(1, "DRAFT"), journal(2, "SUBMITTED"), journal(3)],
            [journal_line(3, 1, 0)],
            [(1, 2, 1, 5, 1)],
        ),
        ([], [journal_line(1, 0, 5)], [(1, 2, 2, 5, 0)]),
    ]
    for headers, lines, expected in batches:
        store = deliver(
            store, totals.watch_pending_journals, journals=headers, journal_lines=lines
        )
        assert values(store.table(totals.PENDING_BY_PERIOD)) == expected


def test_late_arriving_change_splits_existing_version(make_store, deliver):
    january, february, march = (datetime(2026, month, 1) for month in (1, 2, 3))
    initial_changes = [
        change(1, 7, "I", january),
        change(3, 7, "D", march),
        change(4, 8, "I", march),
    ]
    store = deliver(
        make_store(), history.maintain_center_history, changes=initial_changes
    )
    store = deliver(
        store,
        history.maintain_center_history,
        changes=[change(2, 7, "U", february), initial_changes[0]],
    )
    versions = values(
        history.read_center_versions(store), "change_id", "valid_from", "valid_to"
    )
    assert versions == [(1, january, february), (2, february, march), (4, march, None)]


def test_upsert_keeps_highest_row_id_regardless_of_arrival_order(make_store, deliver):
    store = make_store(**make_company_tables(lines=[budget_line(1, 4000, 100, 1, 1)]))
    for row_id_by_center in ({100: 5, 110: 1, 999: 9}, {100: 4, 110: 2}):
        batch = [
            import_row(4000, center_id, 1, row_id, row_id=row_id)
            for center_id, row_id in row_id_by_center.items()
        ]
        store = deliver(store, imports.upsert_import_rows, import_rows=batch)
    assert values(store.ledger.lines, CENTER_ID, "final_amount") == [(100, 5), (110, 2)]
    assert values(
        imports.read_merged_cells(store), CENTER_ID, "row_id", "was_stored"
    ) == [(100, 5, True), (110, 2, False)]
    assert values(store.table(imports.QUARANTINED_ROWS), "row_id", "finding_codes") == [
        (9, "MISSING_COSTCENTER")
    ]


def test_invalid_file_lines_are_quarantined_with_reason(make_store, deliver):
    store = make_store(**make_company_tables())
    # Synthetic lines, two of which are intentionally invalid.
    raw_lines = [
        "heading",
        "4000,CC100,2026,1,5,1,,",
        "cut,off",
        "4000,CC100,2026,1,,,,",
    ]
    lines = [
        file_line(line_number, text)
        for line_number, text in enumerate(raw_lines, start=1)
    ]
    for batch in (lines[:3], lines[3:]):
        store = deliver(store, imports.validate_file_stream, file_lines=batch)
    assert values(imports.read_validation_counts(store)) == [("plan.csv", 1, 1, 1, 6)]
    reasons = values(store.table(imports.QUARANTINED_LINES), "line_number", "reason")
    assert reasons == [
        (3, "The line does not fit its layout"),
        (4, "INVALID_AMOUNT: Amount is NULL"),
    ]


def test_streaming_upsert_picks_up_period_closes_and_center_changes(
    make_store, running, reorganise
):
    store = make_store(
        **make_company_tables(periods=[period(1), period(2), period(3)], lines=[])
    )

    def make_row(row_id: int, center_id: int, period_id: int) -> dict:
        return import_row(4000, center_id, period_id, row_id, row_id=row_id)

    with running(store, imports.upsert_import_rows, "import_rows") as send_batch:
        send_batch(
            make_row(1, 100, 1),
            make_row(2, 100, 2),
            make_row(3, 140, 3),
            make_row(4, 100, 3),
        )
        lock_period(store, 1)
        reorganise(
            store, change(1, 140, "I", NOW), change(2, 110, "U", NOW, is_active=False)
        )
        inject_concurrent_job(store, lambda other_store: lock_period(other_store, 2))
        send_batch(
            make_row(5, 100, 1),
            make_row(6, 100, 2),
            make_row(7, 120, 2),
            make_row(8, 140, 3),
            make_row(9, 110, 3),
            make_row(10, 100, 3),
        )

    assert values(store.ledger.lines, PERIOD_ID, "final_amount") == [
        (1, 1),
        (2, 2),
        (3, 8),
        (3, 10),
    ]
    assert values(
        imports.read_row_outcomes(store),
        "row_id",
        "ifnull(error_codes, outcome)",
        "final_amount",
    ) == [
        *[
            (1, "STORED", 1),
            (2, "STORED", 2),
            (3, "MISSING_COSTCENTER", None),
            (4, "SUPERSEDED", None),
        ],
        *[(row_id, "CLOSED_PERIOD", None) for row_id in (5, 6, 7)],
        *[(8, "STORED", 8), (9, "INACTIVE_CC", None), (10, "STORED", 10)],
    ]


def test_file_lines_are_quarantined_after_concurrent_period_close(make_store, running):
    store = make_store(**make_company_tables())
    inject_concurrent_job(
        store, lambda other_store: lock_period(other_store, 1), before_commit=2
    )
    with running(store, imports.validate_file_stream, "file_lines") as send_batch:
        for line_number in (2, 3):
            send_batch(file_line(line_number, "4000,CC100,2026,1,5,,,"))
    assert values(store.table(imports.ACCEPTED_LINES), "line_number") == [2]
    assert values(store.table(imports.QUARANTINED_LINES), "reason") == [
        "CLOSED_PERIOD: Fiscal period is closed"
    ]


def test_intercompany_balances_handle_late_arriving_budget_and_center_code_change(
    make_store, running, reorganise
):
    store = make_store(**make_company_tables(accounts=[account(8, partner=9)]))
    with running(store, totals.maintain_intercompany_balances, "lines") as send_batch:
        send_batch(budget_line(1, 8, 100, 1, 5), budget_line(2, 8, 110, 1, 7))
        open_concurrent_store(store).commit(
            Append(BUDGETS.name, store.ledger.budgets.replace(1, 2, BUDGET_ID))
        )
        reorganise(store, change(1, 100, "U", NOW, cost_center_code="NEW-1"))
        send_batch(budget_line(2, 8, 110, 1, 1))
        send_batch(budget_line(2, 8, 110, 1, None))
    assert values(store.table(totals.INTERCOMPANY_BALANCES)) == [
        (1, "NEW", 8, 9, 5, 1),
        (2, "CC110", 8, 9, 8, 3),
    ]


def test_live_summary_reflects_center_inserts_deletes_and_renames(
    make_store, make_ledger, running, reorganise
):
    store = make_store(
        **make_company_tables(periods=[period(period_id) for period_id in (1, 2, 3, 4)])
    )
    first_batch = [
        budget_line(1, 4000, 100, 1, 5),
        budget_line(1, 4000, 110, 2, 7),
        budget_line(1, 4000, 120, 3, 9),
        budget_line(1, 4000, 999, 4, 1),
    ]
    second_batch = [budget_line(1, 4000, 999, 4, 2), budget_line(1, 4000, 888, 4, 4)]
    third_batch = [budget_line(1, 5000, 130, 4, 3)]

    def get_period_3_files() -> list[str]:
        return values(
            store.table(totals.LIVE_SUMMARY).filter(f"{PERIOD_ID} = 3"),
            "input_file_name()",
        )

    with running(store, totals.maintain_summary, "lines") as send_batch:
        send_batch(*first_batch)
        send_batch(*second_batch)
        files_before = get_period_3_files()
        center_changes = [
            change(1, 100, "U", NOW),
            change(2, 110, "D", NOW),
            change(3, 999, "I", NOW),
        ]
        inject_concurrent_job(
            store, lambda other_store: reorganise(other_store, *center_changes)
        )
        send_batch(*third_batch)
    summary_df = store.table(totals.LIVE_SUMMARY)
    all_lines_df = make_ledger(lines=[*first_batch, *second_batch, *third_batch]).lines
    assert values(summary_df, "cost_center_name", "total_final_amount") == [
        ("HR", 9),
        ("IT", 3),
        ("v1", 5),
        ("v3", 3),
    ]
    assert values(summary_df) == values(
        reporting.build_budget_summary(store.ledger.with_lines(all_lines_df)),
        *summary_df.columns,
    )
    assert values(store.table(totals.WAITING_CELLS), CENTER_ID) == [
        110,
        888,
    ]  # A deleted center may be reinserted.
    assert get_period_3_files() == files_before


@pytest.mark.parametrize("centers", [40, 400])
def test_rows_written_per_batch_do_not_grow_with_history_size(
    make_store, running, centers
):
    store = make_store()
    initial_changes = [
        change(3 * n + day, n, "U", datetime(2026, 1, day + 1))
        for n in range(centers)
        for day in range(3)
    ]

    def get_file_per_row() -> list[str]:
        return values(store.table(history.TIMELINE), "input_file_name()")

    with running(
        store, history.maintain_center_history, "changes", rows_per_file=20
    ) as send_batch:
        send_batch(*initial_changes)
        files_before = get_file_per_row()
        send_batch(
            initial_changes[5], initial_changes[7] | {"change_id": -1}
        )  # A duplicate, and a change superseded at the same timestamp.
        assert get_file_per_row() == files_before
        send_batch(change(5000, 9, "U", NOW), change(5001, 30, "D", NOW))
    rewritten_row_files = [
        file_name for file_name in get_file_per_row() if file_name not in files_before
    ]
    assert (
        len(rewritten_row_files) <= 2 * 20 + 2
        and len(get_file_per_row()) == len(initial_changes) + 2
    )
    expired_df = history.read_center_versions(store).filter(f"valid_to = '{NOW}'")
    assert values(expired_df, "change_id") == [29, 92]


def test_summary_accumulates_pending_cells_without_state_store(
    make_store, running, reorganise
):
    store = make_store(**make_company_tables())
    with running(store, totals.maintain_summary, "lines") as send_batch:
        for amount in (1, 2):
            send_batch(
                budget_line(1, 4000, 100, 1, amount),
                budget_line(1, 4000, 999, 1, 10 * amount),
            )
        reorganise(store, change(1, 999, "I", NOW))
        send_batch(budget_line(1, 4000, 999, 1, 40))
    summary = values(
        store.table(totals.LIVE_SUMMARY),
        CENTER_ID,
        "total_final_amount",
        "line_item_count",
    )
    assert summary == [(100, 3, 2), (999, 70, 3)]
    assert not list(Path(store.folder).glob("_checkpoints/*/state"))
