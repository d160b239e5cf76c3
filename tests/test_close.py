import pytest
from pyspark.errors import AnalysisException

from closebook.jobs import close
from closebook.jobs.close import CloseSettings, close_period
from closebook.operators import closing
from closebook.operators.closing import CloseType
from closebook.queries.period_end import close_two_periods
from closebook.schemas import BUDGET_ID, IMPORT_ROWS, PERIOD_ID
from closebook.sources.tables import read_table
from tests.rows import (
    NOW,
    account,
    budget,
    cost_center,
    import_row,
    journal,
    budget_line,
    new_run,
    period,
    allocation_rule,
    values,
)
from tests.stopping import crash_after_commits

LEDGER_TABLES = {
    "periods": [period(1, is_closed=True), period(2), period(3)],
    "budgets": [budget(1), budget(2, start_period_id=3, version_number=0)],
    "accounts": [account(1), account(8, partner=9), account(9, partner=8)],
    "centers": [
        cost_center(1, code="US-1"),
        cost_center(2, 1, code="UK-1"),
        cost_center(3, 1, is_active=False),
    ],
    "lines": [
        budget_line(1, 1, 1, 2, 100),
        budget_line(1, 1, 1, 3, 100),
        budget_line(1, 8, 1, 2, 70),
        budget_line(1, 9, 2, 2, -60),
    ],
    "rules": [
        allocation_rule(
            1,
            1,
            '[{"CostCenterID": 2, "AllocationPercentage": 0.5}]',
            source_account_pattern="1",
        )
    ],
}
LOCK_ONLY_OPTIONS = {"consolidate": False, "allocate": False, "reconcile": False}


def get_step_results(report) -> list[tuple]:
    return [(step["step_status"], step["row_count"]) for step in report.steps]


def get_closed_period_ids(store) -> list[int]:
    return values(store.ledger.periods.filter("is_closed"), PERIOD_ID)


def test_close_resumes_after_crashes_and_applies_each_step_once(make_store):
    store = make_store(**LEDGER_TABLES)
    run = new_run()
    settings = CloseSettings(CloseType.HARD)
    for _ in range(4):
        store = crash_after_commits(
            1,
            store,
            lambda reopened_store: close_period(reopened_store, 2, settings, run),
        )
        assert get_closed_period_ids(store) == [1]
    report = close_period(store, 2, settings, run)

    assert report.outcome == "COMPLETED"
    assert get_step_results(report) == [
        *(("COMPLETED", count) for count in (0, 2, 4, 1)),
        ("WARNING", 2),
        ("COMPLETED", 1),
    ]
    ledger = store.ledger
    assert values(ledger.budgets, BUDGET_ID, "status_code") == [
        (1, "LOCKED"),
        (2, "APPROVED"),
        (3, "DRAFT"),
    ]
    assert values(
        ledger.lines.filter("is_allocated"), BUDGET_ID, PERIOD_ID, "final_amount"
    ) == [(3, 2, 50), (3, 2, 100)]
    assert values(ledger.journals, BUDGET_ID, "total_debits") == [(3, 20)]
    assert values(
        ledger.periods.filter(f"{PERIOD_ID} = 2"),
        "closed_by_user_id",
        "closed_date_time",
    ) == [(42, NOW)]
    assert values(store.table(close.SNAPSHOT), "cost_center_id") == [1, 2]

    assert close_period(store, 2, settings, run) == report
    assert values(
        store.table(close.REPORT), "outcome", "steps_by_status['WARNING']"
    ) == [("COMPLETED", 1)]


def test_paused_close_leaves_period_open(make_store):
    store = make_store(**LEDGER_TABLES)
    report = close_period(store, 2, pause_after=close.Step.SNAPSHOT)
    assert (report.outcome, len(report.steps), get_closed_period_ids(store)) == (
        "PAUSED",
        2,
        [1],
    )
    assert not store.has_table(close.REPORT)


def test_next_close_recomputes_consolidation_and_matches_dry_run(
    spark, make_folder, make_store
):
    submitted_rows = [
        import_row(1, 2, 3, 1000),
        import_row(1, 2, 2, 5),
    ]  # The second row targets the closed period.
    steps = close_two_periods(
        spark,
        make_folder(
            **LEDGER_TABLES,
            import_rows=submitted_rows,
            journals=[journal(1, "DRAFT", 3)],
        ),
    )
    assert set(values(steps, "close_number", PERIOD_ID, BUDGET_ID)) == {
        (1, 2, 1),
        (2, 3, 1),
    }
    step_metrics = values(
        steps, "close_number", "step_number", "row_count", "amount", "pending_journals"
    )
    assert [row[2:] for row in step_metrics] == [
        *[
            (0, None, 0),
            (2, None, None),
            (4, 210, None),
            (1, 50, None),
            (2, 20, None),
            (1, None, None),
        ],
        *[
            (1, None, 1),
            (2, None, None),
            (5, 1210, None),
            (1, 50, None),
            (2, 20, None),
            (1, None, None),
        ],
    ]
    post_import_store = make_store(
        **LEDGER_TABLES
        | {
            "lines": [*LEDGER_TABLES["lines"], budget_line(1, 1, 2, 3, 1000)],
            "periods": [period(3)],
        }
    )
    assert values(close.dry_run_final_closes(post_import_store, new_run())) == [
        (3, "FAILED", 5, 1, 2, 20)
    ]


def test_non_data_error_propagates_and_aborts_close(spark, make_store, monkeypatch):
    monkeypatch.setattr(
        close.consolidation, "prepare", lambda *_: spark.sql("SELECT no_such_column")
    )
    store = make_store(**LEDGER_TABLES)
    with pytest.raises(AnalysisException):
        close_period(store, 2)
    assert get_closed_period_ids(store) == [1]


def test_reclosing_period_requires_force(make_store):
    store = make_store(**LEDGER_TABLES)
    rejected_report = close_period(store, 1, CloseSettings(**LOCK_ONLY_OPTIONS))
    assert (rejected_report.outcome, rejected_report.findings[0]["error_code"]) == (
        "VALIDATION_FAILED",
        "ALREADY_CLOSED",
    )
    assert store.version == 0
    forced_report = close_period(
        store, 1, CloseSettings(force=True, **LOCK_ONLY_OPTIONS)
    )
    assert (forced_report.outcome, get_step_results(forced_report)[2:5]) == (
        "COMPLETED",
        [("SKIPPED", 0)] * 3,
    )


def test_final_close_fails_on_unreconciled_pairs_without_creating_journals(make_store):
    store = make_store(**LEDGER_TABLES)
    report = close_period(
        store, 2, CloseSettings(CloseType.FINAL, consolidate=False, allocate=False)
    )
    assert (report.outcome, get_step_results(report)[-1]) == ("FAILED", ("FAILED", 2))
    assert get_closed_period_ids(store) == [1]
    assert store.ledger.journals.isEmpty()


@pytest.mark.parametrize(
    ("close_type", "outcome"),
    [(CloseType.SOFT, "COMPLETED"), (CloseType.FINAL, "FAILED")],
)
def test_only_final_close_aborts_on_failed_step(make_store, close_type, outcome):
    overflowing_lines = [budget_line(1, 1, 1, 2, 9 * 10**14)] * 2
    store = make_store(**LEDGER_TABLES | {"lines": overflowing_lines})
    report = close_period(
        store, 2, CloseSettings(close_type, allocate=False, reconcile=False)
    )
    assert (report.outcome, report.steps[2]["step_status"]) == (outcome, "FAILED")
    assert store.ledger.budgets.count() == 2


def test_dry_run_reports_every_period_without_modifying_ledger(make_store):
    store = make_store(**LEDGER_TABLES)
    assert values(close.dry_run_final_closes(store, new_run())) == [
        (1, "FAILED", 4, 0, 2, 20),
        (2, "FAILED", 4, 1, 2, 20),
        (3, "VALIDATION_FAILED", None, None, None, None),
    ]
    assert values(store.table(close.TRIAL_REPORT), "findings.error_code") == [
        None,
        None,
        ["PRIOR_OPEN"],
    ]
    assert (
        store.ledger.lines.count(),
        store.ledger.journals.count(),
        get_closed_period_ids(store),
    ) == (4, 0, [1])


@pytest.mark.parametrize("force", [False, True])
def test_blocking_findings_by_close_type(spark, make_ledger, force):
    ledger = make_ledger(
        **LEDGER_TABLES | {"journals": [journal(1, "DRAFT", 2), journal(2, "DRAFT", 4)]}
    )
    findings = closing.findings(ledger, spark.range(1, 5).toDF(PERIOD_ID), force=force)
    blocked_close_types = {
        (1, "ALREADY_CLOSED"): [] if force else ["FINAL", "HARD", "SOFT"],
        (2, "PENDING_JOURNALS"): ["FINAL"],
        (3, "PRIOR_OPEN"): ["FINAL", "HARD"],
        (4, "INVALID_PERIOD"): ["FINAL", "HARD", "SOFT"],
    }
    expected = [
        (*finding, close_type)
        for finding, close_types in blocked_close_types.items()
        for close_type in close_types
    ]
    assert (
        values(findings.filter("blocks_close"), PERIOD_ID, "error_code", "close_type")
        == expected
    )
