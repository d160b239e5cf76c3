"""Scalar and table-valued UDFs for SQL users. They are defined in SQL, so Spark plans them with the calling query.

    SELECT * FROM compare_budgets(5, 6, in_year => 2026, of_type => 'X', threshold => 10)
    SELECT v.* FROM budget_header b, LATERAL compare_budgets(b.base_budget_header_id, b.budget_header_id) v
    SELECT * FROM expand_branch()
    SELECT * FROM expand_branch(140, max_depth => 3, include_inactive => true, as_of => DATE '2026-01-01')
    SELECT hierarchy_path(cost_center_id, '/') FROM journal_line
    SELECT allocation_factor(140, 141, 'REVENUE', 43, 5)

Each ``register_`` function creates a session-scoped UDF over the given ledger without triggering any computation. It
replaces any existing function with the same ``name``, so ledgers used in the same session need distinct names.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from closebook.functions.money import exact_ratio_sql
from closebook.ledger import Ledger
from closebook.operators import hierarchy, reporting
from closebook.operators.allocation import factors
from closebook.operators.descent import TreeTraversal
from closebook.operators.hierarchy import PATH_DELIMITER
from closebook.plans.sizing import repartition_by_input_size
from closebook.schemas import ACCOUNT_ID, CELL_KEY, CENTER_ID, PERIOD_ID
from closebook.session import configure_recursion

# Each budget has its own equality predicate, which Spark turns into an equi-join when the arguments are columns.
_COMPARE_BUDGETS_SQL = """(
    base BIGINT, comparison BIGINT, in_year INT DEFAULT NULL, at_center BIGINT DEFAULT NULL,
    of_type STRING DEFAULT NULL, threshold DECIMAL(9, 4) DEFAULT NULL
) RETURNS TABLE RETURN
SELECT comparison AS budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, base AS base_budget_header_id,
    account_number, account_name, account_type, cost_center_code, cost_center_name,
    fiscal_year, fiscal_month, period_name, budget_amount, comparison_amount, variance_amount,
    try_divide(double(variance_amount * 100), double(budget_amount)) + 0D AS variance_percentage,
    {status} AS variance_status,
    int(budget_amount != 0 AND CAST(abs(variance_amount) AS DECIMAL(28, 4)) * 100
        > CAST(abs(budget_amount) AS DECIMAL(28, 4)) * ifnull(threshold, {threshold}BD)) AS exceeds_threshold
FROM (
    SELECT *, CAST(comparison_amount - budget_amount AS DECIMAL(38, 4)) AS variance_amount
    FROM (
        SELECT gl_account_id, cost_center_id, fiscal_period_id,
            CAST(ifnull(sum(base_amount), 0) AS DECIMAL(38, 4)) AS budget_amount,
            CAST(ifnull(sum(other_amount), 0) AS DECIMAL(38, 4)) AS comparison_amount
        FROM (
            SELECT gl_account_id, cost_center_id, fiscal_period_id, final_amount AS base_amount, NULL AS other_amount
            FROM {lines} WHERE budget_header_id = base
            UNION ALL
            SELECT gl_account_id, cost_center_id, fiscal_period_id, NULL, final_amount
            FROM {lines} WHERE budget_header_id = comparison
        )
        JOIN {accounts} USING (gl_account_id) JOIN {periods} USING (fiscal_period_id)
        WHERE (at_center IS NULL OR cost_center_id = at_center)
            AND (in_year IS NULL OR fiscal_year = in_year) AND (of_type IS NULL OR account_type = of_type)
        GROUP BY gl_account_id, cost_center_id, fiscal_period_id
    )
)
JOIN {accounts} USING (gl_account_id) JOIN {periods} USING (fiscal_period_id) JOIN {centers} USING (cost_center_id)"""

_EXPAND_BRANCH_SQL = """(
    root BIGINT DEFAULT NULL, max_depth INT DEFAULT {max_depth}, include_inactive BOOLEAN DEFAULT false,
    as_of DATE DEFAULT NULL, every_root BOOLEAN DEFAULT false
) RETURNS TABLE RETURN
"""

# As in ``joins.skew_join``, joining on the key's bitwise complement lets Spark split a join skewed on one cost center.
_HIERARCHY_PATH_SQL = """(center BIGINT, delimiter STRING DEFAULT '{delimiter}') RETURNS STRING
RETURN array_join((SELECT any_value(names) FROM {paths} WHERE ~cost_center_id = ~center), delimiter)"""

_ALLOCATION_FACTOR_SQL = """(
    source BIGINT, target BIGINT, basis STRING, period BIGINT, budget BIGINT DEFAULT NULL
) RETURNS DECIMAL(18, 10) RETURN ifnull({quotient}, 0)"""

_SCOPE_FILTER_SQL = "allocation_basis = basis AND fiscal_period_id = period AND budget_header_id <=> budget"

_FACTOR_NUMERATOR_SQL = """CASE basis
    WHEN 'EQUAL' THEN 1
    WHEN 'HEADCOUNT' THEN (SELECT sum(target_weight) FROM {weights} WHERE target_cost_center_id = target)
    ELSE (SELECT sum(amount) FROM {center_amounts} WHERE cost_center_id = target AND {in_scope}) END"""

_FACTOR_DENOMINATOR_SQL = """CASE basis
    WHEN 'EQUAL' THEN (SELECT sum(child_count) FROM {children} WHERE source_cost_center_id = source)
    WHEN 'HEADCOUNT' THEN (SELECT sum(child_weight) FROM {children} WHERE source_cost_center_id = source)
    ELSE (SELECT sum(amount) FROM {family_amounts} WHERE credited_id = source AND {in_scope}) END"""


def register_functions(ledger: Ledger, as_of: date) -> None:
    """Register all four SQL functions."""
    register_compare_budgets(ledger)
    register_expand_branch(ledger, as_of)
    register_hierarchy_path(ledger)
    register_allocation_factor(ledger)


def register_compare_budgets(ledger: Ledger, name: str = "compare_budgets") -> None:
    """Register the SQL equivalent of ``reporting.compute_variance_between``. Null filters match all rows."""
    dimension_dfs = {
        "accounts": ledger.accounts,
        "centers": ledger.centers,
        "periods": ledger.periods,
    }
    constants = {
        "threshold": reporting.DEFAULT_THRESHOLD_PERCENT,
        "status": reporting.VARIANCE_STATUS_EXPR,
    }
    # A budget's lines are repeated for every comparison that uses it, so repartition before the fan-out.
    lines_df = repartition_by_input_size(
        ledger.lines.select(*CELL_KEY, "final_amount"), ACCOUNT_ID, CENTER_ID, PERIOD_ID
    )
    _create_temp_function(
        name, _COMPARE_BUDGETS_SQL, {"lines": lines_df, **dimension_dfs}, **constants
    )


def register_expand_branch(
    ledger: Ledger, as_of: date, name: str = "expand_branch"
) -> None:
    """Register ``expand_branch``, which returns the active subtree of a root, or of all top-level roots by default.

    ``as_of`` is the default effective date. The function joins level by level up to ``max_depth``. Spark does not
    support column arguments in a recursive query, so for multiple roots use ``every_root``, which expands each cost
    center under its own ``root_cost_center_id``.
    """
    traversal = TreeTraversal.through_live_centers(
        f"ifnull(as_of, DATE '{as_of}')", "max_depth", "include_inactive"
    )
    is_selected_root = f"(every_root OR cost_center_id = root) AND {traversal.passes}"
    start_condition = f"IF(root IS NULL AND NOT every_root, {traversal.starts_at}, {is_selected_root})"
    configure_recursion(ledger.centers.sparkSession)
    definition = _EXPAND_BRANCH_SQL + replace(
        traversal, starts_at=start_condition
    ).over("{centers}")
    _create_temp_function(
        name,
        definition,
        {"centers": ledger.centers},
        max_depth=hierarchy.DEFAULT_MAX_DEPTH,
    )


def register_hierarchy_path(ledger: Ledger, name: str = "hierarchy_path") -> None:
    """Register a UDF that returns a cost center's ``hierarchy.build_ancestor_paths`` label, or null if unknown."""
    _create_temp_function(
        name,
        _HIERARCHY_PATH_SQL,
        {"paths": hierarchy.get_ancestor_names(ledger.centers)},
        delimiter=PATH_DELIMITER,
    )


def register_allocation_factor(ledger: Ledger, name: str = "allocation_factor") -> None:
    """Register ``allocation_factor``, which accepts any pair of cost centers.

    A null budget means all budgets, and an unknown basis returns 0.
    """
    amounts_df = factors.get_financial_amounts(ledger)
    input_dfs = {
        "weights": factors.get_target_weights(ledger.centers),
        "children": factors.aggregate_active_children(ledger.centers),
        "center_amounts": amounts_df,
        "family_amounts": amounts_df.join(
            factors.expand_to_self_and_parent(ledger.centers), "cost_center_id"
        ),
    }
    ratio_sql = exact_ratio_sql(
        _FACTOR_NUMERATOR_SQL, _FACTOR_DENOMINATOR_SQL, digits=18, decimals=10
    )
    _create_temp_function(
        name,
        _ALLOCATION_FACTOR_SQL.format(quotient=ratio_sql),
        input_dfs,
        in_scope=_SCOPE_FILTER_SQL,
    )


def _create_temp_function(
    name: str, definition: str, input_dfs: dict[str, DataFrame], **constants: object
) -> None:
    """Create a temporary SQL function that reads ``input_dfs`` through temp views prefixed with its name."""
    view_names = {alias: f"_{name}_{alias}" for alias in input_dfs}
    for alias, df in input_dfs.items():
        df.createOrReplaceTempView(view_names[alias])
    spark = next(iter(input_dfs.values())).sparkSession
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition.format(**view_names, **constants)}"
    )
