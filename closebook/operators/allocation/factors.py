"""Allocation factors: a target center's share of a source center's costs when the rule has no explicit share.

Each factor is a target measure divided by a source total:

=========  ==============================  ==============================================
basis      target                          source
=========  ==============================  ==============================================
HEADCOUNT  its weight, if it is active     the weight of its active children
EQUAL      1                               the number of its active children
REVENUE    its type R lines in the period  the same at the source and all its children
EXPENSE    its type X lines in the period  the same at the source and all its children
=========  ==============================  ==============================================

The factor is 0 if either value is missing. The target need not be a child, and factors are not normalized to sum to 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from closebook.functions.money import exact_ratio, zero_if_null
from closebook.ledger import Ledger
from closebook.plans.joins import skew_join
from closebook.plans.staging import stage
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, CENTER_ID, PERIOD_ID

SOURCE = "source_cost_center_id"
TARGET = "target_cost_center_id"
BASIS = "allocation_basis"

_IS_STRUCTURAL = f"{BASIS} IN ('HEADCOUNT', 'EQUAL')"
_IS_FINANCIAL = f"{BASIS} IN ('REVENUE', 'EXPENSE')"


def compute_structural_factors(centers: DataFrame) -> DataFrame:
    """Compute the HEADCOUNT and EQUAL factors for each parent-child pair of centers."""
    children = _get_parent_edges(centers).join(
        get_target_weights(centers), TARGET, "left"
    )
    return skew_join(
        children, aggregate_active_children(centers), [SOURCE], "left"
    ).select(
        TARGET,
        SOURCE,
        _factor("target_weight", "child_weight").alias("headcount_factor"),
        _factor("1", "child_count").alias("equal_factor"),
    )


def compute_financial_factors(ledger: Ledger, per_budget: bool = True) -> DataFrame:
    """Compute the REVENUE and EXPENSE factors for each parent-child pair where the child has lines of that type."""
    totals = compute_financial_totals(ledger, per_budget)
    scope_columns = _get_scope_columns(totals)
    children = skew_join(
        _select_target_totals(totals, scope_columns),
        _get_parent_edges(ledger.centers),
        [TARGET],
    )
    return skew_join(
        children, _select_source_totals(totals, scope_columns), [*scope_columns, SOURCE]
    ).select(
        *scope_columns,
        TARGET,
        SOURCE,
        zero_if_null("own_total").alias("target_amount"),
        zero_if_null("family_total").alias("source_amount"),
        _factor("own_total", "family_total").alias("factor"),
    )


def compute_financial_totals(
    ledger: Ledger, per_budget: bool = True, pairs: DataFrame | None = None
) -> DataFrame:
    """Compute and stage revenue and expense totals per center and period, with and without the center's children.

    ``own_total`` is null where only the children have lines. If ``per_budget`` is false, totals span
    all budgets. If ``pairs`` is given, only the totals needed for their factors are computed.
    """
    scope_columns = [BUDGET_ID, PERIOD_ID, BASIS] if per_budget else [PERIOD_ID, BASIS]
    rollup_mapping = expand_to_self_and_parent(ledger.centers)
    if pairs is not None:
        required_centers = (
            pairs.filter(_IS_FINANCIAL)
            .selectExpr(f"stack(2, {SOURCE}, {TARGET}) AS credited_id")
            .distinct()
        )
        rollup_mapping = stage(
            skew_join(rollup_mapping, required_centers, ["credited_id"], "left_semi")
        )
    return stage(
        skew_join(_financial_lines(ledger), rollup_mapping, [CENTER_ID])
        .groupBy(*scope_columns, "credited_id")
        .agg(
            expr(
                f"sum(IF({CENTER_ID} = credited_id, ifnull(final_amount, 0), NULL)) AS own_total"
            ),
            expr("sum(ifnull(final_amount, 0)) AS family_total"),
        )
        .withColumnRenamed("credited_id", CENTER_ID)
    )


def with_factors(pairs: DataFrame, centers: DataFrame, totals: DataFrame) -> DataFrame:
    """Add a ``factor`` column by source, target, basis and period, and by budget if ``totals`` has that column.

    ``totals`` is the output of ``compute_financial_totals``. Measures are computed once, and each pair goes through
    only the joins its basis requires. This scans ``pairs`` several times, so it should be cheap to recompute.
    """
    scope_columns = _get_scope_columns(totals)
    structural_pairs = skew_join(
        pairs.filter(_IS_STRUCTURAL),
        aggregate_active_children(centers),
        [SOURCE],
        "left",
    )
    structural_pairs = skew_join(
        structural_pairs, get_target_weights(centers), [TARGET], "left"
    ).selectExpr(
        *pairs.columns,
        f"IF({BASIS} = 'EQUAL', 1, target_weight) AS measure",
        f"IF({BASIS} = 'EQUAL', child_count, child_weight) AS whole",
    )
    financial_pairs = skew_join(
        pairs.filter(_IS_FINANCIAL),
        _select_source_totals(totals, scope_columns),
        [*scope_columns, SOURCE],
        "left",
        by_hash=True,
    )
    financial_pairs = skew_join(
        financial_pairs,
        _select_target_totals(totals, scope_columns),
        [*scope_columns, TARGET],
        "left",
        by_hash=True,
    )
    other_pairs = pairs.filter(f"({_IS_STRUCTURAL} OR {_IS_FINANCIAL}) IS NOT TRUE")
    return (
        structural_pairs.union(
            financial_pairs.select(*pairs.columns, "own_total", "family_total")
        )
        .unionByName(other_pairs, allowMissingColumns=True)
        .select(*pairs.columns, _factor("measure", "whole").alias("factor"))
    )


def expand_to_measured_periods(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Expand pairs with a financial basis to one row per budget and period in which the target has a total.

    Other pairs get a null budget and period.
    """
    target_periods = _select_target_totals(totals, _get_scope_columns(totals)).drop(
        "own_total"
    )
    financial_pairs = skew_join(
        pairs.filter(_IS_FINANCIAL), target_periods, [BASIS, TARGET]
    )
    return financial_pairs.unionByName(
        pairs.filter(f"({_IS_FINANCIAL}) IS NOT TRUE"), allowMissingColumns=True
    )


def get_financial_amounts(ledger: Ledger) -> DataFrame:
    """Return each revenue and expense ``amount`` twice: with its budget ID, and with a null ID for all budgets."""
    budget_rollup_expr = f"explode(array({BUDGET_ID}, NULL)) AS {BUDGET_ID}"
    return _financial_lines(ledger).selectExpr(
        budget_rollup_expr, PERIOD_ID, BASIS, CENTER_ID, "final_amount AS amount"
    )


def expand_to_self_and_parent(centers: DataFrame) -> DataFrame:
    """Map each center to the sources it rolls up into (itself and its parent), as ``credited_id``."""
    self_and_parent_expr = f"stack(2, {CENTER_ID}, nullif(parent_cost_center_id, {CENTER_ID})) AS credited_id"
    return centers.selectExpr(CENTER_ID, self_and_parent_expr).filter(
        "credited_id IS NOT NULL"
    )


def aggregate_active_children(centers: DataFrame) -> DataFrame:
    """Compute ``child_weight`` and ``child_count`` for each source that has active children."""
    return (
        centers.filter("is_active AND parent_cost_center_id IS NOT NULL")
        .groupBy(expr(f"parent_cost_center_id AS {SOURCE}"))
        .agg(
            expr("sum(allocation_weight) AS child_weight"),
            expr("count(*) AS child_count"),
        )
    )


def get_target_weights(centers: DataFrame) -> DataFrame:
    """Return the ``target_weight`` of each active center."""
    return centers.filter("is_active").selectExpr(
        f"{CENTER_ID} AS {TARGET}", "allocation_weight AS target_weight"
    )


def _factor(numerator: str, denominator: str) -> Column:
    return coalesce(
        exact_ratio(numerator, denominator, digits=18, decimals=10), expr("0BD")
    )


def _get_parent_edges(centers: DataFrame) -> DataFrame:
    edges = centers.selectExpr(
        f"{CENTER_ID} AS {TARGET}", f"parent_cost_center_id AS {SOURCE}"
    )
    return skew_join(
        edges, centers.selectExpr(f"{CENTER_ID} AS {SOURCE}"), [SOURCE], "left_semi"
    )


def _financial_lines(ledger: Ledger) -> DataFrame:
    account_bases = ledger.accounts.filter("account_type IN ('R', 'X')").selectExpr(
        ACCOUNT_ID, f"IF(account_type = 'R', 'REVENUE', 'EXPENSE') AS {BASIS}"
    )
    return skew_join(ledger.lines, account_bases, [ACCOUNT_ID])


def _get_scope_columns(totals: DataFrame) -> list[str]:
    return [name for name in (BUDGET_ID, PERIOD_ID, BASIS) if name in totals.columns]


def _select_source_totals(totals: DataFrame, scope_columns: list[str]) -> DataFrame:
    return totals.selectExpr(*scope_columns, f"{CENTER_ID} AS {SOURCE}", "family_total")


def _select_target_totals(totals: DataFrame, scope_columns: list[str]) -> DataFrame:
    return totals.filter("own_total IS NOT NULL").selectExpr(
        *scope_columns, f"{CENTER_ID} AS {TARGET}", "own_total"
    )
