"""Tests for posting, reversing and purging journals while rewriting only the affected files."""

from pathlib import Path

import pytest

from closebook import LedgerStore, Refused
from closebook.jobs.journal_posting import BLOCKED_JOURNALS, post_approved_journals
from closebook.jobs.reversals import reverse_due_journals
from closebook.jobs.upkeep import purge_journals
from closebook.schemas import JOURNAL_LINES, JOURNALS
from closebook.sources.store import Overwrite
from tests.rows import (
    NOW,
    account,
    budget,
    cost_center,
    journal,
    journal_line,
    new_run,
    period,
    values,
)
from tests.stopping import crash_after_commits
from tests.watching import inject_concurrent_job, lock_period

MASTER_DATA = {
    "budgets": [budget(1)],
    "periods": [period(1, is_closed=None), period(2, is_closed=True), period(3)],
    "accounts": [account(1), account(2, is_postable=False)],
    "centers": [cost_center(1, is_active=False)],
}
AUTO_REVERSAL_FIELDS = {"is_auto_reverse": True, "reversal_period_id": 3}


def make_balanced_lines(
    journal_id: int, amount: object = 5, **debit_overrides: object
) -> list[dict]:
    return [
        journal_line(journal_id, amount, 0, **debit_overrides),
        journal_line(journal_id, 0, amount),
    ]


def get_input_files(store: LedgerStore) -> list[set[str]]:
    return [
        set(df.inputFiles())
        for df in (store.ledger.journals, store.ledger.journal_lines)
    ]


def test_journal_is_posted_once_or_blocked_by_first_failed_check(make_store):
    cases = [
        ("POSTED", 0, {"total_debits": 99}, make_balanced_lines(0)),
        ("NO_BUDGET", 0, {"budget_header_id": 9, "fiscal_period_id": 9}, []),
        ("NO_PERIOD", 0, {"fiscal_period_id": 9}, []),
        ("PERIOD_CLOSED", 0, {"fiscal_period_id": 2}, []),
        ("NO_LINES", 0, {"posted_by_user_id": 7}, []),
        (
            "BAD_LINES",
            2,
            {},
            [
                *make_balanced_lines(5, gl_account_id=2),
                *make_balanced_lines(5, gl_account_id=9, cost_center_id=9),
            ],
        ),
        (
            "BAD_LINES",
            4,
            {},
            [
                *make_balanced_lines(6, -5),
                journal_line(6, 1, 2),
                journal_line(6, 0, 0, cost_center_id=9),
            ],
        ),
        ("UNBALANCED", 0, {}, [*make_balanced_lines(7), journal_line(7, "0.0001", 0)]),
    ]
    headers = [
        journal(journal_id, "APPROVED", **overrides)
        for journal_id, (_, _, overrides, _) in enumerate(cases)
    ]
    lines = [
        *(line for *_, case_lines in cases for line in case_lines),
        *make_balanced_lines(8),
    ]
    store = make_store(
        **MASTER_DATA, journals=[*headers, journal(8, "approved")], journal_lines=lines
    )
    journals_before = values(store.ledger.journals)
    store = crash_after_commits(0, store, post_approved_journals)
    assert values(store.ledger.journals) == journals_before

    outcomes = [(journal_id, *case[:2]) for journal_id, case in enumerate(cases)]
    assert (
        values(
            post_approved_journals(store, run=new_run()),
            "journal_id",
            "outcome",
            "bad_lines",
        )
        == outcomes
    )
    assert (
        values(store.table(BLOCKED_JOURNALS), "journal_id", "outcome", "bad_lines")
        == outcomes[1:]
    )
    posting_cols = [
        "status_code",
        "total_debits",
        "total_credits",
        "posted_by_user_id",
        "posted_date_time",
    ]
    assert values(store.ledger.journals.filter("journal_id = 0"), *posting_cols) == [
        ("POSTED", 5, 5, 42, NOW)
    ]
    assert values(store.ledger.journals)[1:] == journals_before[1:]
    assert "POSTED" not in values(post_approved_journals(store), "outcome")


def test_concurrent_period_close_blocks_posting_and_reversal(make_store):
    headers = [
        journal(1, "APPROVED", 1),
        journal(2, "APPROVED", 3),
        journal(3, **AUTO_REVERSAL_FIELDS),
    ]
    store = make_store(
        **MASTER_DATA,
        journals=headers,
        journal_lines=[*make_balanced_lines(1), *make_balanced_lines(2)],
    )
    inject_concurrent_job(store, lambda other_store: lock_period(other_store, 1))
    assert values(
        post_approved_journals(store, period_id=1), "journal_id", "outcome"
    ) == [(1, "PERIOD_CLOSED")]
    inject_concurrent_job(store, lambda other_store: lock_period(other_store, 3))
    assert values(reverse_due_journals(store), "outcome") == ["PERIOD_CLOSED"]
    assert values(store.ledger.journals, "status_code") == [
        "APPROVED",
        "APPROVED",
        "POSTED",
    ]


@pytest.mark.parametrize(
    ("job", "status"),
    [(post_approved_journals, "APPROVED"), (reverse_due_journals, "POSTED")],
)
def test_rejects_header_total_overflow(make_store, job, status):
    store = make_store(
        **MASTER_DATA,
        journals=[journal(4, status, **AUTO_REVERSAL_FIELDS)],
        journal_lines=make_balanced_lines(4, 9 * 10**14) * 2,
    )
    with pytest.raises(Refused, match="journal 4 is too large"):
        job(store)
    assert store.version == 0


@pytest.mark.parametrize(
    ("job", "status", "rewritten", "left"),
    [
        (purge_journals, "REJECTED", [1, 1], (39, 78)),
        (reverse_due_journals, "POSTED", [1, 0], (41, 82)),
        (post_approved_journals, "APPROVED", [1, 0], (40, 80)),
    ],
)
def test_rewrites_only_affected_files_and_rerun_writes_none(
    make_store, job, status, rewritten, left
):
    headers = [
        (
            journal(journal_id, status, **AUTO_REVERSAL_FIELDS)
            if journal_id == 17
            else journal(journal_id, "DRAFT")
        )
        for journal_id in range(40)
    ]
    store = make_store(
        **MASTER_DATA,
        journals=headers,
        journal_lines=[line for n in range(40) for line in make_balanced_lines(n)],
    )
    write_options = {"maxRecordsPerFile": "10"}
    store.commit(
        *(
            Overwrite(t.name, store.ledger.table(t), options=write_options)
            for t in (JOURNALS, JOURNAL_LINES)
        )
    )
    files_before = get_input_files(store)
    job(store)
    store = LedgerStore(store.spark, store.folder)
    assert [
        len(before - after)
        for before, after in zip(files_before, get_input_files(store), strict=True)
    ] == rewritten
    assert (store.ledger.journals.count(), store.ledger.journal_lines.count()) == left

    def list_data_files() -> set[Path]:
        return {
            path
            for table in (JOURNALS, JOURNAL_LINES)
            for path in Path(store.folder, table.name).rglob("*")
        }

    files_after_first_run = list_data_files()
    job(store)
    assert list_data_files() == files_after_first_run


def test_purges_partitioned_seed_with_special_characters_in_path(
    spark, make_ledger, tmp_path
):
    headers = [
        journal(1, "REJECTED", 1),
        journal(2, "DRAFT", 1),
        journal(3, "POSTED", 2),
        journal(4, "DRAFT", 3),
    ]
    ledger = make_ledger(journals=headers, journal_lines=make_balanced_lines(1))
    seed_dir = tmp_path / "ü 100%+"
    ledger.journals.write.partitionBy("fiscal_period_id").parquet(
        f"{seed_dir}/{JOURNALS.name}.parquet"
    )
    ledger.journal_lines.write.parquet(f"{seed_dir}/{JOURNAL_LINES.name}.parquet")
    store = LedgerStore(spark, f"{seed_dir}-store", seed_dir)
    for status in ("REJECTED", "POSTED"):
        purge_journals(store, status)
    assert values(store.ledger.journals, "journal_id", "fiscal_period_id") == [
        (2, 1),
        (4, 3),
    ]
    assert store.ledger.journal_lines.isEmpty()
