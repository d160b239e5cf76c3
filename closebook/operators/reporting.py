"""Budget summaries and variance reports."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_sketch_agg, percentile_approx, xxhash64

from closebook.functions.money import exceeds_share, zero_if_null, safe_divide, total
from closebook.functions.text import extract_entity_code
from closebook.ledger import Ledger
from closebook.operators import hierarchy
from closebook.plans.joins import skew_join
from closebook.plans.ordering import top_n_per_group
from closebook.plans.sizing import repartition_by_input_size
from closebook.schemas import (
    ACCOUNT_ID,
    ACCOUNTS,
    BUDGET_ID,
    BUDGETS,
    CELL_KEY,
    CENTER_ID,
    CENTERS,
    PERIOD_ID,
    PERIODS,
    SERIES_KEY,
    TableSpec,
)

DEFAULT_THRESHOLD_PERCENT = Decimal(100)
VARIANCE_STATUS_EXPR = "CASE sign(variance_amount) WHEN 1 THEN 'FAVORABLE' WHEN -1 THEN 'UNFAVORABLE' ELSE 'ON_TARGET' END"

_BUDGET_LABELS = [
    "budget_code",
    "budget_name",
    "budget_type",
    "scenario_type",
    "fiscal_year",
]
_ACCOUNT_LABELS = ["account_number", "account_name", "account_type"]
_CENTER_LABELS = ["cost_center_code", "cost_center_name"]

SUMMARY_MASTER_TABLES = (BUDGETS, PERIODS, ACCOUNTS, CENTERS)
_SUMMARY_LABELS = {
    BUDGET_ID: _BUDGET_LABELS,
    PERIOD_ID: ["fiscal_quarter", "fiscal_month", "period_name"],
    ACCOUNT_ID: _ACCOUNT_LABELS,
    CENTER_ID: [*_CENTER_LABELS, "parent_cost_center_id"],
}

# At this accuracy, the percentile sketch's rank error is at most 1/1000 of the group size.
_PERCENTILE_ACCURACY = 1000
# Amounts below this have at most 15 digits, so they round-trip through the sketch's conversion to double.
_DOUBLE_PRECISION_LIMIT = 10**11
# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def aggregate_cell_totals(lines: DataFrame) -> DataFrame:
    """Aggregate amounts and line counts per cell. ``lines`` may be a streaming DataFrame.

    The final amount is recomputed from its components, since the stored value can be null or stale.
    """
    return lines.groupBy(*CELL_KEY).agg(
        total("original_amount").alias("total_original_amount"),
        total("adjusted_amount").alias("total_adjusted_amount"),
        zero_if_null("sum(original_amount) + sum(adjusted_amount)").alias(
            "total_final_amount"
        ),
        total("local_currency_amount").alias("total_local_currency"),
        total("reporting_currency_amount").alias("total_reporting_currency"),
        expr("count(*) AS line_item_count"),
    )


def merge_cell_totals(cells: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per cell."""
    sum_exprs = [
        total(name).alias(name) for name in cells.columns if name.startswith("total_")
    ]
    return (
        repartition_by_input_size(cells, *CELL_KEY)
        .groupBy(*CELL_KEY)
        .agg(*sum_exprs, expr("sum(line_item_count) AS line_item_count"))
    )


def with_labels(cells: DataFrame, ledger: Ledger) -> DataFrame:
    """Add report labels from the master tables, dropping cells with an unmatched id."""
    period_labels = _SUMMARY_LABELS[PERIOD_ID]
    center_labels = _SUMMARY_LABELS[CENTER_ID]
    labelled = _with_master_columns(cells, ledger, center_labels, period_labels)
    return skew_join(
        labelled, ledger.budgets.select(BUDGET_ID, *_BUDGET_LABELS), [BUDGET_ID]
    ).select(
        *CELL_KEY,
        *_BUDGET_LABELS,
        *period_labels,
        *_ACCOUNT_LABELS,
        *center_labels,
        *(name for name in cells.columns if name not in CELL_KEY),
    )


def build_budget_summary(ledger: Ledger) -> DataFrame:
    """Return one labelled row per budget, account, cost center and period, without hierarchy rollups."""
    return with_labels(aggregate_cell_totals(ledger.lines), ledger)


def flag_known_ids(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``is_known``, true if all of a row's ids exist in the master tables, as ``with_labels`` requires."""
    flagged = df
    for master in SUMMARY_MASTER_TABLES:
        ids = ledger.table(master).selectExpr(
            master.id_column, f"true AS in_{master.name}"
        )
        flagged = skew_join(flagged, ids, [master.id_column], "left")
    in_all_masters = " AND ".join(
        f"in_{master.name}" for master in SUMMARY_MASTER_TABLES
    )
    return flagged.selectExpr(*df.columns, f"({in_all_masters}) IS TRUE AS is_known")


def find_periods_with_stale_labels(summary: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the (budget, period) pairs whose stored summary labels or ids no longer match the master tables."""

    def find_mismatches(master: TableSpec) -> DataFrame:
        join_keys = [master.id_column, *_SUMMARY_LABELS[master.id_column]]
        stored_labels = summary.select(
            *dict.fromkeys([BUDGET_ID, PERIOD_ID, *join_keys])
        ).distinct()
        return skew_join(
            stored_labels,
            ledger.table(master).select(*join_keys),
            join_keys,
            "left_anti",
        ).select(BUDGET_ID, PERIOD_ID)

    return reduce(
        DataFrame.union, map(find_mismatches, SUMMARY_MASTER_TABLES)
    ).distinct()


def find_line_count_mismatches(summary: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the budgets whose stored summary line count differs from the ledger's.

    Ledger lines are counted only if all four of their ids exist in the master tables.
    """
    lines = ledger.lines.select(*CELL_KEY)
    for master in SUMMARY_MASTER_TABLES:
        lines = skew_join(
            lines,
            ledger.table(master).select(master.id_column),
            [master.id_column],
            "left_semi",
        )
    counts = lines.selectExpr(BUDGET_ID, "1L AS surplus").union(
        summary.selectExpr(BUDGET_ID, "-line_item_count")
    )
    return (
        counts.groupBy(BUDGET_ID)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .select(BUDGET_ID)
    )


def with_budget_totals(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the ``line_count``, ``allocated_lines`` and ``total_amount`` of each row's budget."""
    totals = lines.groupBy(BUDGET_ID).agg(
        expr("count(*) AS line_count"),
        expr("count_if(is_allocated) AS allocated_lines"),
        total("final_amount").alias("total_amount"),
    )
    return df.join(totals, BUDGET_ID, "left").fillna(0, totals.columns[1:])


def compute_variance(
    ledger: Ledger,
    comparisons: DataFrame | None = None,
    threshold_percent: Decimal = DEFAULT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Compute the per-cell variance between budgets, treating a cell missing from either side as 0.

    ``comparisons`` pairs a ``budget_header_id`` with a ``base_budget_header_id``. By default every
    budget is compared with its base budget. The status depends only on the sign of the variance,
    even for expenses, and the threshold flags rows without filtering them. Both sides are summed
    in a single aggregation.
    """
    sides = (
        (ledger.budgets if comparisons is None else comparisons)
        .filter("base_budget_header_id IS NOT NULL")
        .selectExpr(
            BUDGET_ID,
            "base_budget_header_id",
            "stack(2, base_budget_header_id, true, budget_header_id, false) AS (side_id, is_base)",
        )
    )
    amounts = ledger.lines.selectExpr(
        "budget_header_id AS side_id", ACCOUNT_ID, CENTER_ID, PERIOD_ID, "final_amount"
    )
    cells = (
        skew_join(amounts, sides, ["side_id"])
        .groupBy(*CELL_KEY, "base_budget_header_id")
        .agg(
            total("IF(is_base, final_amount, NULL)").alias("budget_amount"),
            total("IF(is_base, NULL, final_amount)").alias("comparison_amount"),
        )
        .withColumn(
            "variance_amount", zero_if_null("comparison_amount - budget_amount")
        )
    )
    period_labels = ["fiscal_year", "fiscal_month", "period_name"]
    exceeds_threshold = exceeds_share(
        "variance_amount", "budget_amount", Decimal(str(threshold_percent)) / 100
    )
    return _with_master_columns(cells, ledger, _CENTER_LABELS, period_labels).select(
        *CELL_KEY,
        "base_budget_header_id",
        *_ACCOUNT_LABELS,
        *_CENTER_LABELS,
        *period_labels,
        "budget_amount",
        "comparison_amount",
        "variance_amount",
        safe_divide("variance_amount * 100", "budget_amount").alias(
            "variance_percentage"
        ),
        expr(f"{VARIANCE_STATUS_EXPR} AS variance_status"),
        (expr("budget_amount != 0") & exceeds_threshold)
        .cast("int")
        .alias("exceeds_threshold"),
    )


def compute_variance_between(
    ledger: Ledger,
    base_budget_id: int,
    comparison_budget_id: int,
    *,
    fiscal_year: int | None = None,
    cost_center_id: int | None = None,
    account_type: str | None = None,
    threshold_percent: Decimal = DEFAULT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Run ``compute_variance`` on any two budgets, optionally filtered by fiscal year, cost center or account type."""
    lines = ledger.lines.filter(
        col(BUDGET_ID).isin(base_budget_id, comparison_budget_id)
    )
    comparison = lines.sparkSession.range(1).selectExpr(
        f"{comparison_budget_id:d}L AS budget_header_id",
        f"{base_budget_id:d}L AS base_budget_header_id",
    )
    cells = compute_variance(ledger.with_lines(lines), comparison, threshold_percent)
    for column, value in {
        "fiscal_year": fiscal_year,
        CENTER_ID: cost_center_id,
        "account_type": account_type,
    }.items():
        if value is not None:
            cells = cells.filter(col(column) == value)
    return cells


def roll_up_variances(variances: DataFrame, centers: DataFrame) -> DataFrame:
    """Aggregate variances by account type over each cost center's entire subtree."""
    sum_exprs = [
        total(name).alias(name)
        for name in ("budget_amount", "comparison_amount", "variance_amount")
    ]
    group_keys = [BUDGET_ID, CENTER_ID, "account_type"]
    center_totals = variances.groupBy(*group_keys).agg(
        *sum_exprs, expr("sum(exceeds_threshold) AS flagged_cells")
    )
    return (
        hierarchy.explode_to_ancestors(center_totals, hierarchy.build_ancestry(centers))
        .groupBy(*group_keys)
        .agg(
            *sum_exprs,
            safe_divide("sum(variance_amount) * 100", "sum(budget_amount)").alias(
                "variance_percentage"
            ),
            expr("sum(flagged_cells) AS flagged_cells"),
        )
    )


def get_top_variances(variances: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top (account, cost center) pairs per budget and entity, by absolute net variance over all periods."""
    series = (
        variances.groupBy(
            *SERIES_KEY, extract_entity_code("cost_center_code").alias("entity_code")
        )
        .agg(total("variance_amount").alias("variance_amount"))
        .filter("variance_amount != 0")
    )
    sort_keys = [F.abs("variance_amount").desc(), ACCOUNT_ID, CENTER_ID]
    return top_n_per_group(
        series, "variance_rank", [BUDGET_ID, "entity_code"], sort_keys, limit
    ).select(
        BUDGET_ID,
        "entity_code",
        "variance_rank",
        ACCOUNT_ID,
        CENTER_ID,
        "variance_amount",
    )


def estimate_amount_percentiles(lines: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of line amounts per budget and account.

    The sketches merge across tasks, which avoids a full sort of each group. Each estimate is an
    actual amount from its group: the rare amounts that exceed double precision are recovered by
    joining back to the lines.
    """
    group_keys = [BUDGET_ID, ACCOUNT_ID]
    percentiles = {"lower_band": 0.05, "median_amount": 0.5, "upper_band": 0.95}
    amounts = lines.filter("final_amount IS NOT NULL").selectExpr(
        "*", "CAST(final_amount AS DOUBLE) AS estimate"
    )
    estimates = (
        amounts.groupBy(*group_keys)
        .agg(
            expr("count(*) AS line_count"),
            percentile_approx(
                "estimate", list(percentiles.values()), _PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        .selectExpr(
            *group_keys, "line_count", "posexplode(estimates) AS (band, estimate)"
        )
    )
    large_amounts = (
        amounts.filter(
            f"final_amount >= {_DOUBLE_PRECISION_LIMIT} OR final_amount <= -{_DOUBLE_PRECISION_LIMIT}"
        )
        .groupBy(*group_keys, "estimate")
        .agg(expr("min(final_amount) AS exact"))
    )
    amount_expr = "ifnull(exact, try_cast(estimate AS DECIMAL(19, 4)))"
    return (
        estimates.join(large_amounts, [*group_keys, "estimate"], "left")
        .groupBy(*group_keys, "line_count")
        .agg(
            *(
                expr(f"max(IF(band = {band}, {amount_expr}, NULL)) AS {name}")
                for band, name in enumerate(percentiles)
            )
        )
    )


def estimate_planning_coverage(lines: DataFrame) -> DataFrame:
    """Estimate distinct counts of planned cost centers and series, per period and per budget (null period).

    Budget-level estimates come from the union of the per-period sketches, so the lines are scanned once.
    """
    sketches = lines.groupBy(BUDGET_ID, PERIOD_ID).agg(
        expr("count(*) AS line_count"),
        hll_sketch_agg(CENTER_ID, _HLL_LG_CONFIG_K).alias("centers"),
        hll_sketch_agg(xxhash64(ACCOUNT_ID, CENTER_ID), _HLL_LG_CONFIG_K).alias(
            "series"
        ),
    )
    merged = sketches.groupingSets(
        [[BUDGET_ID, PERIOD_ID], [BUDGET_ID]], BUDGET_ID, PERIOD_ID
    ).agg(
        expr("sum(line_count) AS line_count"),
        expr("hll_union_agg(centers) AS centers"),
        expr("hll_union_agg(series) AS series"),
    )
    # An unmerged sketch's estimate depends on input order. Union each sketch with itself to make it deterministic.
    return merged.selectExpr(
        BUDGET_ID,
        PERIOD_ID,
        "line_count",
        "hll_sketch_estimate(hll_union(centers, centers)) AS center_estimate",
        "hll_sketch_estimate(hll_union(series, series)) AS series_estimate",
    )


def _with_master_columns(
    cells: DataFrame, ledger: Ledger, center_labels: list[str], period_labels: list[str]
) -> DataFrame:
    cells = skew_join(
        cells, ledger.centers.select(CENTER_ID, *center_labels), [CENTER_ID]
    )
    cells = skew_join(
        cells, ledger.accounts.select(ACCOUNT_ID, *_ACCOUNT_LABELS), [ACCOUNT_ID]
    )
    return skew_join(
        cells, ledger.periods.select(PERIOD_ID, *period_labels), [PERIOD_ID]
    )
