"""Budget consolidation with intercompany eliminations.

Two methods are available. ``roll_up`` aggregates each line to all ancestors of its cost center and
nets intercompany amounts of opposite sign. ``consolidate_direct`` aggregates each cell in the active
tree without rolling up and eliminates adjacent offsetting lines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from closebook.functions.money import zero_if_null, total
from closebook.ledger import Ledger
from closebook.operators import hierarchy
from closebook.plans.joins import skew_join
from closebook.plans.ordering import stage_sorted_slices, repartition_by_slice
from closebook.plans.staging import run_concurrently, stage
from closebook.schemas import (
    ACCOUNT_ID,
    BUDGET_ID,
    CELL_KEY,
    CENTER_ID,
    PERIOD_ID,
    SERIES_KEY,
)

_CANCELS_PREVIOUS = "amount != 0 AND amount = -previous.amount"

IS_APPROVED = "ifnull(status_code IN ('APPROVED', 'LOCKED'), false)"
IS_CONSOLIDATION = "budget_type = 'CONSOLIDATED'"

CELL_SCHEMA = (
    "budget_header_id BIGINT, gl_account_id BIGINT, cost_center_id BIGINT, fiscal_period_id BIGINT,"
    " consolidated_amount DECIMAL(38, 4), elimination_amount DECIMAL(38, 4), final_amount DECIMAL(38, 4),"
    " source_count BIGINT"
)

# SQL expressions that derive a consolidated budget's header fields from the source header.
NEW_HEADER = {
    "budget_code": "concat(budget_code, '_CONSOL')",
    "budget_name": "concat(budget_name, ' - Consolidated')",
    "version_number": "version_number + 1",
}


def with_eligibility(budgets: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to the budget headers: NOT_APPROVED, ALREADY_CONSOLIDATED or ELIGIBLE."""
    base_budgets = budgets.filter(IS_CONSOLIDATION).selectExpr(
        f"base_budget_header_id AS {BUDGET_ID}", "true AS is_consolidated"
    )
    verdict_expr = (
        f"CASE WHEN NOT {IS_APPROVED} THEN 'NOT_APPROVED' WHEN is_consolidated THEN 'ALREADY_CONSOLIDATED'"
        " ELSE 'ELIGIBLE' END"
    )
    return budgets.join(base_budgets.distinct(), BUDGET_ID, "left").selectExpr(
        *budgets.columns, f"{verdict_expr} AS verdict"
    )


def get_eligible_budgets(budgets: DataFrame) -> DataFrame:
    """Return the approved budget headers that have not been consolidated yet."""
    return with_eligibility(budgets).filter("verdict = 'ELIGIBLE'").drop("verdict")


def check_eligibility(budgets: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each budget's consolidation eligibility, line count and proposed header fields.

    A budget id that has lines but no header is reported as NOT_FOUND.
    """
    return (
        with_eligibility(budgets)
        .join(lines.groupBy(BUDGET_ID).count(), BUDGET_ID, "full")
        .selectExpr(
            BUDGET_ID,
            "ifnull(verdict, 'NOT_FOUND') AS verdict",
            "ifnull(count, 0) AS line_count",
            *(
                f"IF(verdict = 'ELIGIBLE', {expr}, NULL) AS new_{name}"
                for name, expr in NEW_HEADER.items()
            ),
        )
    )


def roll_up(
    lines: DataFrame, accounts: DataFrame, ancestry: DataFrame, eliminate: bool = True
) -> DataFrame:
    """Sum each cost center's subtree by budget, account and period.

    For intercompany accounts, the elimination is the smaller of the positive and negative totals in absolute value.
    It is subtracted from a sum that is already net, so +100 and -80 give 20 - 80 = -60. The consolidated,
    elimination and final amounts are all returned. ``ancestry`` is the output of ``hierarchy.build_ancestry``.

    Lines with the same budget, account and period share a partition and produce at most one cell per cost center,
    so they are shuffled only once, before being exploded to their ancestors.
    """
    exploded = hierarchy.explode_to_ancestors(
        lines.select(*CELL_KEY, "final_amount"),
        ancestry,
        [BUDGET_ID, ACCOUNT_ID, PERIOD_ID],
    )
    subtree_totals = exploded.groupBy(*CELL_KEY).agg(
        F.expr("sum(greatest(final_amount, 0)) AS positive"),
        F.expr("sum(least(final_amount, 0)) AS negative"),
        F.expr("count(*) AS source_count"),
    )
    flagged = skew_join(
        subtree_totals,
        accounts.select(ACCOUNT_ID, "intercompany_flag"),
        [ACCOUNT_ID],
        "left",
    )
    elimination_expr = (
        "IF(intercompany_flag, least(positive, -negative), 0)" if eliminate else "0"
    )
    return flagged.select(
        *CELL_KEY,
        *_build_amount_columns("positive + negative", elimination_expr),
        "source_count",
    )


def consolidate_direct(
    ledger: Ledger, as_of: date, eliminate: bool = True
) -> DataFrame:
    """Sum each cell whose cost center is in the active tree, without rolling up to parents.

    Offsets are summed by budget, account and cost center, and the full sum is subtracted from every period of that series.
    """
    lines = ledger.lines
    ancestry, offsets = run_concurrently(
        lines.sparkSession,
        lambda: hierarchy.build_active_ancestry(ledger.centers, as_of),
        lambda: find_offsetting_lines(lines, ledger.accounts) if eliminate else None,
    )
    cells = lines.groupBy(*CELL_KEY).agg(
        F.expr("sum(final_amount) AS amount"), F.expr("count(*) AS source_count")
    )
    cells = skew_join(cells, ancestry.select(CENTER_ID), [CENTER_ID], "left_semi")
    if offsets is None:
        return cells.select(
            *CELL_KEY, *_build_amount_columns("amount", "0"), "source_count"
        )
    eliminations = offsets.groupBy(*SERIES_KEY).agg(
        total("elimination_amount").alias("eliminated")
    )
    joined = skew_join(cells, eliminations, SERIES_KEY, "left", by_hash=True)
    return joined.select(
        *CELL_KEY, *_build_amount_columns("amount", "eliminated"), "source_count"
    )


def find_offsetting_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return pairs of adjacent intercompany lines that offset each other exactly.

    Within each budget and account, lines are ordered by cost center, period and id. A line is paired with
    the next if their amounts are opposite and neither is already paired. No sequential scan is needed: within
    a run of offsetting lines, this is every other adjacent pair, counted from the start of the run.
    """
    group_keys = [BUDGET_ID, ACCOUNT_ID]
    intercompany = skew_join(
        lines,
        accounts.filter("intercompany_flag").select(ACCOUNT_ID),
        [ACCOUNT_ID],
        "left_semi",
    )
    sorted_lines = stage_sorted_slices(
        intercompany.selectExpr(
            *CELL_KEY, "budget_line_item_id AS line_id", "final_amount AS amount"
        ),
        [*group_keys, CENTER_ID, PERIOD_ID, "line_id"],
    )
    partition_keys = [*group_keys, "slice"]
    slice_window = f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY place)"
    lines_with_runs = stage(
        repartition_by_slice(sorted_lines, sorted_lines)
        .selectExpr(
            "*",
            f"lag(struct(line_id, amount)) {slice_window} AS previous",
            f"row_number() {slice_window} AS position",
        )
        .selectExpr(
            "*",
            f"max(IF(position = 1 OR {_CANCELS_PREVIOUS}, NULL, position)) {slice_window} AS run_start",
        )
    )
    second_line_candidates = lines_with_runs.filter(
        "run_start IS NULL OR (position - run_start) & 1 = 1"
    )
    return (
        skew_join(
            second_line_candidates,
            _runs_across_slices(lines_with_runs, group_keys),
            partition_keys,
        )
        .withColumn("previous", coalesce("previous", "line_before"))
        .filter("(position - ifnull(run_start, first_run_start)) & 1 = 1")
        .selectExpr(
            "previous.line_id AS first_line_id",
            "line_id AS second_line_id",
            *SERIES_KEY,
            "previous.amount AS elimination_amount",
        )
    )


def finalize_amounts(
    consolidated: DataFrame, decimals: int | None = None, keep_zeros: bool = True
) -> DataFrame:
    """Optionally round the final amounts (half away from zero), then drop zero amounts unless ``keep_zeros`` is set."""
    if decimals is not None:
        consolidated = consolidated.withColumn(
            "final_amount", zero_if_null(f"round(final_amount, {decimals:d})")
        )
    return consolidated if keep_zeros else consolidated.filter("final_amount != 0")


def diff_root_amounts(
    before: DataFrame, after: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compare the final amounts of two consolidations at the root cost centers."""
    roots = centers.filter("parent_cost_center_id IS NULL").select(CENTER_ID)

    def select_root_amounts(consolidated: DataFrame, alias: str) -> DataFrame:
        return skew_join(consolidated, roots, [CENTER_ID], "left_semi").selectExpr(
            *CELL_KEY, f"final_amount AS {alias}"
        )

    return (
        select_root_amounts(after, "amount_after")
        .join(select_root_amounts(before, "amount_before"), CELL_KEY, "left")
        .select(
            *CELL_KEY,
            zero_if_null("amount_before").alias("amount_before"),
            "amount_after",
        )
        .withColumn("change_amount", zero_if_null("amount_after - amount_before"))
    )


def _build_amount_columns(
    consolidated_expr: str, elimination_expr: str
) -> list[Column]:
    return [
        zero_if_null(consolidated_expr).alias("consolidated_amount"),
        zero_if_null(elimination_expr).alias("elimination_amount"),
        zero_if_null(
            f"ifnull({consolidated_expr}, 0) - ifnull({elimination_expr}, 0)"
        ).alias("final_amount"),
    ]


def _runs_across_slices(lines_with_runs: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the preceding line (``line_before``) and the first run's start position for each group and slice.

    The start position is less than 1 if the run began in an earlier slice.
    """
    preceding_window = f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    slice_stats = lines_with_runs.groupBy(*group_keys, "slice").agg(
        F.expr("count(*) AS size"),
        F.expr("max(run_start) AS last_start"),
        F.expr("min_by(amount, position) AS amount"),
        F.expr("max_by(struct(line_id, amount), position) AS last_line"),
    )
    inherited_start = (
        f"max(passed + ifnull(last_start, own_start)) {preceding_window} - passed"
    )
    return (
        slice_stats.selectExpr(
            "*",
            f"last(last_line) {preceding_window} AS previous",
            f"ifnull(sum(size) {preceding_window}, 0) AS passed",
        )
        .selectExpr("*", f"IF({_CANCELS_PREVIOUS}, NULL, 1) AS own_start")
        .withColumn("first_run_start", F.expr(f"ifnull(own_start, {inherited_start})"))
        .selectExpr(*group_keys, "slice", "previous AS line_before", "first_run_start")
    )
