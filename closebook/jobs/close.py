"""Period close workflow: validate, snapshot, consolidate, allocate, reconcile, lock.

Each step commits its writes atomically with a progress checkpoint. Restarting a close with the same
run id skips checkpointed steps, so nothing is posted twice. Streams and imports may run
concurrently: a step that hits a write conflict is retried.
"""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from decimal import Decimal
from enum import StrEnum
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from closebook.errors import Refused
from closebook.jobs import allocation, consolidation, reconciliation
from closebook.jobs.consolidation import ConsolidationSettings, Mode
from closebook.operators import closing
from closebook.operators.closing import CloseType
from closebook.operators.intercompany import balances
from closebook.plans.staging import run_concurrently, stage
from closebook.run import Run
from closebook.schemas import BUDGET_ID, BUDGETS, CENTER_ID, PERIOD_ID, PERIODS
from closebook.sources.store import (
    Append,
    Change,
    LedgerStore,
    Overwrite,
    retry_on_conflict,
)
from closebook.sources.tables import create_single_row_df

SNAPSHOT = "close_cost_center_snapshot"
REPORT = "close_report"
TRIAL_REPORT = "close_trial_report"

_STEP_SCHEMA = (
    "step_number INT, step_name STRING, step_status STRING, row_count BIGINT, amount DECIMAL(38, 4),"
    " budget_header_id BIGINT, message STRING"
)
REPORT_SCHEMA = (
    "run_id STRING, fiscal_period_id BIGINT, active_budget_id BIGINT, close_type STRING, closed_by_user_id BIGINT,"
    " outcome STRING,"
    " findings ARRAY<STRUCT<error_code STRING, severity STRING, blocks_close BOOLEAN, pending_journals BIGINT>>,"
    f" steps ARRAY<STRUCT<{_STEP_SCHEMA}>>, steps_by_status MAP<STRING, INT>"
)

# SQLSTATE class for data exceptions, such as an amount that overflows its column.
_DATA_EXCEPTION_SQLSTATE_CLASS = "22"

_log = logging.getLogger(__name__)


class Step(StrEnum):
    """The steps of a period close, in execution order."""

    VALIDATE = "VALIDATE"
    SNAPSHOT = "SNAPSHOT"
    CONSOLIDATE = "CONSOLIDATE"
    ALLOCATE = "ALLOCATE"
    RECONCILE = "RECONCILE"
    LOCK = "LOCK"


@dataclass(frozen=True)
class CloseSettings:
    """The close type, whether a closed period may be closed again, and which steps to run."""

    close_type: CloseType = CloseType.SOFT
    force: bool = False
    consolidate: bool = True
    allocate: bool = True
    reconcile: bool = True


# A soft close that runs only the validate, snapshot and lock steps.
LOCK_ONLY = CloseSettings(consolidate=False, allocate=False, reconcile=False)


@dataclass(frozen=True)
class CloseReport:
    """The result of a period close. ``outcome`` is COMPLETED, VALIDATION_FAILED, FAILED or PAUSED."""

    run_id: str
    fiscal_period_id: int
    active_budget_id: int | None
    close_type: str
    closed_by_user_id: int | None
    outcome: str
    findings: list[dict]
    steps: list[dict]


@dataclass(frozen=True)
class _StepResult:
    """A step's status, metrics and changes to commit."""

    status: str = "COMPLETED"
    row_count: int = 0
    amount: Decimal | None = None
    budget_id: int | None = None
    message: str | None = None
    changes: list[Change] = field(default_factory=list)


def close_period(
    store: LedgerStore,
    period_id: int,
    settings: CloseSettings = CloseSettings(),
    run: Run | None = None,
    pause_after: Step | None = None,
) -> CloseReport:
    """Close a period on behalf of the run's user, or resume the close with the same run id.

    A blocking validation finding aborts the close before anything is written. SOFT and HARD closes
    draft adjustments and continue after a failed step. A FINAL close drafts no adjustments and leaves
    the period open if a step fails or an intercompany pair is unreconciled. ``pause_after`` stops after
    the given step so a controller can review the postings before the period is locked.
    """
    return _PeriodCloseRunner(store, period_id, settings, run or Run()).perform(
        pause_after
    )


def dry_run_final_closes(store: LedgerStore, run: Run | None = None) -> DataFrame:
    """Simulate a forced final close of every period and report the outcomes, without modifying ledger tables."""
    run = run or Run()
    simulation = closing.simulate_final_close(store.ledger, run.day)
    outcomes_df = stage(simulation.outcomes)
    findings_df = simulation.findings.groupBy(PERIOD_ID).agg(
        expr(
            "sort_array(collect_list(struct(error_code, severity, pending_journals))) AS findings"
        )
    )
    store.commit(
        Append(
            TRIAL_REPORT,
            run.tag(outcomes_df.join(findings_df, PERIOD_ID, "left")),
            "json",
        )
    )
    return outcomes_df


class _PeriodCloseRunner:
    """Runs a single period close, resuming after any steps checkpointed by earlier attempts."""

    def __init__(
        self, store: LedgerStore, period_id: int, settings: CloseSettings, run: Run
    ) -> None:
        self.store = store
        self.period_id = period_id
        self.settings = settings
        self.run = run
        self.is_final = CloseType(settings.close_type) == CloseType.FINAL
        self.job = f"close/{period_id}/{run.run_id}"
        store.catch_up()
        state = store.progress(self.job) or self._opening()
        self.findings: list[dict] = state["findings"]
        self.active_budget_id: int | None = state["active_budget_id"]
        self.steps: list[dict] = state["steps"]

    def perform(self, pause_after: Step | None) -> CloseReport:
        if not self.steps:
            status = (
                "FAILED"
                if any(finding["blocks_close"] for finding in self.findings)
                else "COMPLETED"
            )
            self.steps = self._with_step(
                Step.VALIDATE, _StepResult(status, len(self.findings))
            )
        step_fns = [
            partial(self._publish, Step.SNAPSHOT, self._snapshot),
            partial(
                self._attempt,
                Step.CONSOLIDATE,
                self._consolidate,
                self.settings.consolidate,
            ),
            partial(
                self._attempt, Step.ALLOCATE, self._allocate, self.settings.allocate
            ),
            partial(
                self._attempt, Step.RECONCILE, self._reconcile, self.settings.reconcile
            ),
            partial(self._publish, Step.LOCK, self._lock),
        ]
        while (
            self._report(self.steps).outcome == "PAUSED"
            and self.steps[-1]["step_name"] != pause_after
        ):
            step_fns[len(self.steps) - 1]()
        return self._report(self.steps)

    def _opening(self) -> dict:
        findings, budget_id = run_concurrently(
            self.store.spark, self._findings, self._budget_in_force
        )
        return {"findings": findings, "active_budget_id": budget_id, "steps": []}

    def _findings(self) -> list[dict]:
        period_df = self.store.spark.range(
            self.period_id, self.period_id + 1, numPartitions=1
        ).toDF(PERIOD_ID)
        findings_df = closing.findings(
            self.store.ledger,
            period_df,
            [self.settings.close_type],
            self.settings.force,
        )
        return [
            row.asDict() for row in findings_df.drop(PERIOD_ID, "close_type").collect()
        ]  # At most one row per check.

    def _snapshot(self) -> _StepResult:
        active_centers_df = self.store.ledger.centers.filter("is_active").selectExpr(
            f"{self.period_id:d}L AS {PERIOD_ID}",
            CENTER_ID,
            "cost_center_code",
            "cost_center_name",
            "parent_cost_center_id",
            "allocation_weight",
        )
        return _StepResult(
            row_count=active_centers_df.count(),
            changes=[Append(SNAPSHOT, self.run.tag(active_centers_df))],
        )

    def _consolidate(self) -> _StepResult:
        """Create a new consolidation in DIRECT mode, since a rollup's parent rows would allocate costs twice."""
        ledger = self.store.ledger
        source_id = self.active_budget_id
        if source_id is None:
            return _StepResult(
                "SKIPPED",
                amount=Decimal(0),
                message="No approved budget spans the period",
            )
        source_df = ledger.budgets.filter(col(BUDGET_ID) == source_id)
        staged = consolidation.prepare(
            self.store, source_df, ConsolidationSettings(Mode.DIRECT), self.run
        )
        budget_id = staged.headers.first()[BUDGET_ID]
        return _StepResult(
            "COMPLETED",
            staged.lines.count,
            staged.lines.total,
            budget_id,
            changes=staged.changes,
        )

    def _allocate(self) -> _StepResult:
        budget_id = self._working_budget_id()
        if budget_id is None:
            return _StepResult(amount=Decimal(0))
        staged = allocation.prepare(self.store, [budget_id], self.period_id, self.run)
        return _StepResult(
            "COMPLETED",
            staged.lines.count,
            staged.lines.total,
            budget_id,
            changes=staged.changes,
        )

    def _reconcile(self) -> _StepResult:
        budget_id = self._working_budget_id()
        if budget_id is None:
            return _StepResult(amount=Decimal(0))
        ledger = self.store.ledger.for_budgets([budget_id])
        entities_df = balances.map_centers_to_entities(ledger.centers)
        result = reconciliation.compute_reconciliation(
            ledger, balances.compute_ledger_pairs(ledger, entities_df)
        )
        if not self.is_final:
            result = reconciliation.with_adjustments(
                self.store, result, entities_df, self.run.day, self.run
            )
        unreconciled_count, variance = _count_and_sum(
            result.pairs.filter("pair_status = 'UNRECONCILED'"), "abs(variance_amount)"
        )
        status = (
            "COMPLETED"
            if unreconciled_count == 0
            else "FAILED" if self.is_final else "WARNING"
        )
        return _StepResult(
            status,
            unreconciled_count,
            variance,
            budget_id,
            changes=result.changes(self.run),
        )

    def _lock(self) -> _StepResult:
        ledger = self.store.ledger
        return _StepResult(
            row_count=ledger.budgets.filter(
                closing.is_locked_by_close(self.period_id)
            ).count(),
            changes=[
                Overwrite(
                    PERIODS.name,
                    closing.mark_closed(ledger.periods, self.period_id, self.run),
                ),
                Overwrite(
                    BUDGETS.name,
                    closing.lock_budgets(ledger.budgets, self.period_id, self.run),
                ),
            ],
        )

    def _budget_in_force(self) -> int | None:
        ledger = self.store.ledger
        active_budget = closing.get_active_budgets(
            ledger.periods.filter(col(PERIOD_ID) == self.period_id), ledger.budgets
        ).first()
        return None if active_budget is None else active_budget[BUDGET_ID]

    def _working_budget_id(self) -> int | None:
        """Return the id of this close's consolidated budget, falling back to the active budget."""
        budget_ids = [
            step[BUDGET_ID] for step in self.steps if step[BUDGET_ID] is not None
        ]
        return budget_ids[0] if budget_ids else self.active_budget_id

    def _attempt(
        self, step: Step, step_fn: Callable[[], _StepResult], is_enabled: bool
    ) -> None:
        """Run an optional step. ``Refused`` and Spark data exceptions mark it FAILED; other errors propagate."""
        try:
            self._publish(
                step,
                (
                    step_fn
                    if is_enabled
                    else partial(_StepResult, "SKIPPED", message="Switched off")
                ),
            )
        except (Refused, PySparkException) as error:
            if isinstance(error, PySparkException) and not (
                error.getSqlState() or ""
            ).startswith(_DATA_EXCEPTION_SQLSTATE_CLASS):
                raise
            _log.exception(
                "Step %s of the close of period %d failed", step, self.period_id
            )
            self._publish(step, partial(_StepResult, "FAILED", message=str(error)))

    def _publish(self, step: Step, step_fn: Callable[[], _StepResult]) -> None:
        retry_on_conflict(partial(self._perform_and_commit, step, step_fn))

    def _perform_and_commit(
        self, step: Step, step_fn: Callable[[], _StepResult]
    ) -> None:
        snapshot = self.store.snapshot()
        result = step_fn()
        steps = self._with_step(step, result)
        changes = list(result.changes)
        if (report := self._report(steps)).outcome != "PAUSED":
            report_row = asdict(report) | {
                "steps_by_status": Counter(entry["step_status"] for entry in steps)
            }
            changes.append(
                Append(
                    REPORT,
                    create_single_row_df(self.store.spark, report_row, REPORT_SCHEMA),
                    "json",
                )
            )
        self.store.commit(
            *changes, progress={self.job: asdict(report)}, judged_by=snapshot
        )
        self.steps = steps

    def _with_step(self, step: Step, result: _StepResult) -> list[dict]:
        entry = {
            "step_number": len(self.steps) + 1,
            "step_name": str(step),
            "step_status": result.status,
            "row_count": result.row_count,
            "amount": None if result.amount is None else f"{result.amount:.4f}",
            BUDGET_ID: result.budget_id,
            "message": result.message,
        }
        return [*self.steps, entry]

    def _report(self, steps: list[dict]) -> CloseReport:
        """Build the close report from the steps recorded so far."""
        if steps[0]["step_status"] == "FAILED":
            outcome = "VALIDATION_FAILED"
        elif self.is_final and steps[-1]["step_status"] == "FAILED":
            outcome = "FAILED"
        else:
            outcome = "COMPLETED" if len(steps) == len(Step) else "PAUSED"
        metadata = (
            self.run.run_id,
            self.period_id,
            self.active_budget_id,
            str(self.settings.close_type),
        )
        return CloseReport(*metadata, self.run.user_id, outcome, self.findings, steps)


def _count_and_sum(df: DataFrame, amount_expr: str) -> tuple[int, Decimal]:
    return tuple(df.selectExpr("count(*)", f"ifnull(sum({amount_expr}), 0)").first())
