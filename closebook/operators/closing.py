"""Period close operations: validation, active budget lookup, budget locking and close simulation."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from closebook.functions.money import total
from closebook.ledger import Ledger
from closebook.operators import consolidation
from closebook.operators.allocation import amounts, rules
from closebook.operators.intercompany import balances, totals
from closebook.operators.journals import IS_PENDING
from closebook.operators.posting import update_where
from closebook.plans.joins import join_ranges, skew_join
from closebook.plans.staging import stage
from closebook.run import Run
from closebook.schemas import (
    ACCOUNT_ID,
    BUDGET_ID,
    CELL_KEY,
    CENTER_ID,
    LINES,
    PERIOD_ID,
)


class CloseType(StrEnum):
    """The strictness level of a period close.

    HARD also requires the fiscal year's earlier months to be closed. FINAL additionally requires
    no pending journals or unreconciled balances.
    """

    SOFT = "SOFT"
    HARD = "HARD"
    FINAL = "FINAL"


# Validation error codes and the SQL condition that triggers each.
_CHECKS = {
    "INVALID_PERIOD": "fiscal_year IS NULL",
    "ALREADY_CLOSED": "is_closed AND NOT is_forced",
    "PRIOR_OPEN": "close_type != 'SOFT' AND first_open_month < fiscal_month",
    "PENDING_JOURNALS": "fiscal_year IS NOT NULL AND pending > 0",
}


@dataclass(frozen=True)
class TrialClose:
    """Per-period validation findings and outcomes of a simulated forced final close."""

    findings: DataFrame
    outcomes: DataFrame


def findings(
    ledger: Ledger,
    requested_periods: DataFrame,
    close_types: Iterable[CloseType] = tuple(CloseType),
    force: bool = False,
) -> DataFrame:
    """Return the validation errors and warnings for each ``fiscal_period_id`` in ``requested_periods``, per close type."""
    first_open_months = (
        ledger.periods.filter("NOT is_closed AND NOT is_adjustment_period")
        .groupBy("fiscal_year")
        .agg(expr("min(fiscal_month) AS first_open_month"))
    )
    pending_counts = (
        ledger.journals.filter(IS_PENDING)
        .groupBy(PERIOD_ID)
        .agg(expr("count(*) AS pending"))
    )
    close_type_literals = ", ".join(
        f"'{CloseType(close_type)}'" for close_type in close_types
    )
    check_exprs = ", ".join(
        f"IF({condition}, '{code}', NULL)" for code, condition in _CHECKS.items()
    )
    is_blocking = "error_code != 'PENDING_JOURNALS' OR close_type = 'FINAL'"
    return (
        requested_periods.select(PERIOD_ID)
        .distinct()
        .join(
            ledger.periods.join(first_open_months, "fiscal_year", "left"),
            PERIOD_ID,
            "left",
        )
        .join(pending_counts, PERIOD_ID, "left")
        .selectExpr(
            "*",
            f"{force} AS is_forced",
            f"explode(array({close_type_literals})) AS close_type",
        )
        .selectExpr(
            PERIOD_ID,
            "close_type",
            "pending",
            f"explode(array({check_exprs})) AS error_code",
        )
        .filter("error_code IS NOT NULL")
        .selectExpr(
            PERIOD_ID,
            "close_type",
            "error_code",
            f"IF({is_blocking}, 'ERROR', 'WARNING') AS severity",
            f"{is_blocking} AS blocks_close",
            "IF(error_code = 'PENDING_JOURNALS', pending, NULL) AS pending_journals",
        )
    )


def get_active_budgets(periods: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the approved budget covering each period, if any, preferring the highest version and then the highest id."""
    covering_budgets = join_ranges(
        periods.select(PERIOD_ID),
        col(PERIOD_ID),
        budgets.filter(consolidation.IS_APPROVED),
        low=col("start_period_id"),
        high=col("end_period_id"),
    )
    return covering_budgets.groupBy(PERIOD_ID).agg(
        expr(f"max(struct(version_number, {BUDGET_ID})).{BUDGET_ID} AS {BUDGET_ID}")
    )


def compute_planned_amounts(ledger: Ledger) -> DataFrame:
    """Return every period with its active budget and that budget's line count and planned amount for the period."""
    planned_totals = ledger.lines.groupBy(PERIOD_ID, BUDGET_ID).agg(
        expr("count(*) AS line_count"), total("final_amount").alias("planned_amount")
    )
    return (
        ledger.periods.select(PERIOD_ID)
        .join(get_active_budgets(ledger.periods, ledger.budgets), PERIOD_ID, "left")
        .join(planned_totals, [PERIOD_ID, BUDGET_ID], "left")
        .fillna(0, ["line_count", "planned_amount"])
    )


def is_locked_by_close(period_id: int) -> Column:
    """Return a predicate matching the budget headers that closing the period would lock."""
    return expr(
        f"status_code = 'APPROVED' AND {period_id:d} BETWEEN start_period_id AND end_period_id"
    )


def mark_closed(periods: DataFrame, period_id: int, run: Run) -> DataFrame:
    """Return ``periods`` with the given period marked as closed by the run's user."""
    updates = {
        "is_closed": lit(True),
        "closed_by_user_id": lit(run.user_id),
        "closed_date_time": run.timestamp,
    }
    return update_where(
        periods,
        col(PERIOD_ID) == period_id,
        updates | {"modified_date_time": run.timestamp},
    )


def lock_budgets(budgets: DataFrame, period_id: int, run: Run) -> DataFrame:
    """Return ``budgets`` with every approved budget covering the period marked as locked."""
    updates = {"status_code": lit("LOCKED"), "locked_date_time": run.timestamp}
    return update_where(
        budgets,
        is_locked_by_close(period_id),
        updates | {"modified_date_time": run.timestamp},
    )


def simulate_final_close(ledger: Ledger, as_of: date) -> TrialClose:
    """Simulate a forced final close of each period independently against the unchanged ledger.

    All trials run in one batch. Each budget is consolidated once for all periods in which it is active.
    Allocations never cross periods, so a trial's balances are the consolidated budget's balances plus
    the amounts allocated in that period.
    """
    close_findings = stage(
        findings(ledger, ledger.periods, [CloseType.FINAL], force=True)
    )
    valid_periods = ledger.periods.select(PERIOD_ID).join(
        close_findings.filter("blocks_close"), PERIOD_ID, "left_anti"
    )
    trials = stage(
        get_active_budgets(ledger.periods, ledger.budgets).join(
            valid_periods, PERIOD_ID
        )
    )

    cells = consolidation.consolidate_direct(
        ledger.with_lines(ledger.lines_of(trials)), as_of
    )
    consolidated = LINES.conform(
        stage(cells.selectExpr(*CELL_KEY, "final_amount", "false AS is_allocated"))
    )
    trial_ledger = ledger.with_lines(
        skew_join(consolidated, trials, [PERIOD_ID, BUDGET_ID], "left_semi")
    )
    allocated = stage(
        amounts.allocate(trial_ledger, rules.get_active_rules(ledger.rules, as_of))
        .results.groupBy(
            BUDGET_ID,
            ACCOUNT_ID,
            expr(f"target_cost_center_id AS {CENTER_ID}"),
            PERIOD_ID,
        )
        .agg(
            expr("sum(allocated_amount) AS final_amount"),
            expr("count(*) AS allocated_lines"),
        )
    )

    metric_columns = [
        "consolidated_lines",
        "allocated_lines",
        "unreconciled_pairs",
        "unreconciled_variance",
    ]
    trial_results = (
        valid_periods.join(trials, PERIOD_ID, "left")
        .join(
            consolidated.groupBy(BUDGET_ID).agg(expr("count(*) AS consolidated_lines")),
            BUDGET_ID,
            "left",
        )
        .join(
            allocated.groupBy(PERIOD_ID).agg(
                expr("sum(allocated_lines) AS allocated_lines")
            ),
            PERIOD_ID,
            "left",
        )
        .join(
            _reconcile_trials(ledger, trials, consolidated, LINES.conform(allocated)),
            PERIOD_ID,
            "left",
        )
        .fillna(0, metric_columns)
        .selectExpr(
            PERIOD_ID,
            "IF(unreconciled_pairs > 0, 'FAILED', 'COMPLETED') AS outcome",
            *metric_columns,
        )
    )
    outcomes = (
        ledger.periods.select(PERIOD_ID)
        .join(trial_results, PERIOD_ID, "left")
        .fillna("VALIDATION_FAILED", ["outcome"])
    )
    return TrialClose(close_findings, outcomes)


def _reconcile_trials(
    ledger: Ledger, trials: DataFrame, consolidated: DataFrame, allocated: DataFrame
) -> DataFrame:
    """Return each trial's reconciliation summary. The period id is aliased as the budget id to group pairs by trial."""
    period_as_budget = f"{PERIOD_ID} AS {BUDGET_ID}"
    keys = [period_as_budget, balances.ENTITY, ACCOUNT_ID, balances.PARTNER]
    baseline = balances.compute_ledger_balances(ledger.with_lines(consolidated))
    deltas = balances.get_intercompany_lines(ledger.with_lines(allocated)).selectExpr(
        *keys, "amount"
    )
    adjusted = balances.compute_entity_balances(
        deltas.union(
            skew_join(baseline, trials, [BUDGET_ID]).selectExpr(*keys, "balance_amount")
        )
    )
    return totals.summary(
        trials.selectExpr(period_as_budget), adjusted
    ).withColumnRenamed(BUDGET_ID, PERIOD_ID)
