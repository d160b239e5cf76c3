"""Forecast reports: wide-format pivots, quarterly totals and summary metrics."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from closebook.functions.money import safe_divide
from closebook.ledger import Ledger
from closebook.operators.forecast.methods import ForecastSettings
from closebook.plans.joins import skew_join
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, CENTER_ID, PERIOD_ID, SERIES_KEY

STORED_AMOUNT = "try_cast(forecast_amount AS DECIMAL(19, 4))"

_LABELS = ["account_number", "cost_center_code"]


def pivot_by_position(
    forecast: DataFrame, future_periods: DataFrame, ledger: Ledger, width: int
) -> DataFrame:
    """Pivot to one row per series, with columns ``amount_01`` onward for its budget's period names in alphabetical order.

    The schema is the same for all budgets. ``period_names`` lists the period name for each amount column.
    """
    slots = future_periods.selectExpr(
        BUDGET_ID,
        PERIOD_ID,
        "period_name",
        f"sort_array(collect_set(period_name) OVER (PARTITION BY {BUDGET_ID})) AS names",
    ).selectExpr(
        BUDGET_ID,
        PERIOD_ID,
        "array_position(names, period_name) AS slot",
        "array_join(names, ',') AS period_names",
    )
    pivot_columns = [f"amount_{slot:02d}" for slot in range(1, width + 1)]
    return _pivot_slots(
        skew_join(forecast, slots, [BUDGET_ID, PERIOD_ID]),
        ledger,
        ["period_names"],
        pivot_columns,
    )


def pivot_by_period_name(
    forecast: DataFrame, future_periods: DataFrame, ledger: Ledger
) -> DataFrame:
    """Pivot to one row per series and one column per period name, in alphabetical order.

    The number of names collected to the driver is bounded by the size of the calendar.
    """
    period_names = sorted(
        row.period_name
        for row in future_periods.select("period_name").distinct().collect()
    )
    slot = array_position(lit(period_names).cast("array<string>"), col("period_name"))
    slots = future_periods.select(BUDGET_ID, PERIOD_ID, slot.alias("slot"))
    return _pivot_slots(
        skew_join(forecast, slots, [BUDGET_ID, PERIOD_ID]),
        ledger,
        [],
        _deduplicate_column_names(period_names),
    )


def aggregate_by_quarter(forecast: DataFrame, ledger: Ledger) -> DataFrame:
    """Sum the forecast and its bounds by budget, account type and quarter."""
    with_account_type = skew_join(
        forecast, ledger.accounts.select(ACCOUNT_ID, "account_type"), [ACCOUNT_ID]
    )
    return (
        skew_join(
            with_account_type,
            ledger.periods.select(PERIOD_ID, "fiscal_year", "fiscal_quarter"),
            [PERIOD_ID],
        )
        .groupBy(BUDGET_ID, "account_type", "fiscal_year", "fiscal_quarter")
        .agg(
            expr("sum(forecast_amount) AS total_forecast"),
            expr("sum(lower_bound) AS total_lower_bound"),
            expr("sum(upper_bound) AS total_upper_bound"),
        )
    )


def metrics(
    budgets: DataFrame,
    baselines: DataFrame,
    forecast: DataFrame,
    settings: ForecastSettings,
) -> DataFrame:
    """Return each budget's history and forecast point counts and the dispersion of its history."""
    forecast_counts = forecast.groupBy(BUDGET_ID).agg(
        expr("count(*) AS forecast_points"),
        expr(f"count_if({STORED_AMOUNT} IS NULL) AS unstored_points"),
    )
    metric_columns = [
        "history_points",
        "forecast_points",
        "mean_absolute_residual",
        "history_std_dev",
    ]
    json_fields = [
        f"'{settings.method}' AS forecast_method",
        f"{settings.history_periods:d} AS history_periods",
        f"{settings.horizon:d} AS horizon",
        *metric_columns,
        "unstored_points",
    ]
    json_expr = (
        f"to_json(struct({', '.join(json_fields)}), map('ignoreNullFields', 'false'))"
    )
    return (
        budgets.select(BUDGET_ID)
        .join(_compute_dispersion(baselines), BUDGET_ID, "left")
        .join(forecast_counts, BUDGET_ID, "left")
        .fillna(0, ["history_points", "forecast_points", "unstored_points"])
        .selectExpr(BUDGET_ID, *metric_columns, f"{json_expr} AS metrics_json")
    )


def _compute_dispersion(baselines: DataFrame) -> DataFrame:
    """Compute the point count and dispersion of each budget's history without rescanning it.

    The total sum of squares has three components: within each series, between series of the same
    length, and between length groups.
    """
    series_mean = "CAST(total_amount AS DECIMAL(26, 4)) / last_position"
    within_sum_of_squares = "sum((last_position - 1) * power(ifnull(std_dev, 0), 2))"
    stats_by_length = baselines.groupBy(BUDGET_ID, "last_position").agg(
        expr("sum(last_position) AS points"),
        expr("sum(total_residual) AS residuals"),
        expr(f"double(avg({series_mean})) AS mean"),
        expr(
            f"{within_sum_of_squares} + sum(last_position) * var_pop({series_mean}) AS squares"
        ),
    )
    budget_window = f"OVER (PARTITION BY {BUDGET_ID})"
    return (
        stats_by_length.selectExpr("*", f"mean - min(mean) {budget_window} AS excess")
        .selectExpr(
            "*",
            f"excess - sum(points * excess) {budget_window} / sum(points) {budget_window} AS apart",
        )
        .groupBy(BUDGET_ID)
        .agg(
            expr("sum(points) AS history_points"),
            safe_divide("sum(residuals)", "sum(points)").alias(
                "mean_absolute_residual"
            ),
            expr(
                "sqrt(try_divide(sum(squares + points * apart * apart), sum(points) - 1)) AS history_std_dev"
            ),
        )
    )


def _pivot_slots(
    forecast: DataFrame,
    ledger: Ledger,
    passthrough_columns: list[str],
    pivot_columns: list[str],
) -> DataFrame:
    """Sum each series' amounts into one column per 1-based ``slot``."""
    sum_exprs = [
        f"sum(IF(slot = {slot}, forecast_amount, NULL))"
        for slot in range(1, len(pivot_columns) + 1)
    ]
    pivoted = forecast.groupBy(*SERIES_KEY, *passthrough_columns).agg(
        expr(f"array({', '.join(sum_exprs)}) AS amounts")
    )
    pivoted = skew_join(
        pivoted, ledger.accounts.select(ACCOUNT_ID, "account_number"), [ACCOUNT_ID]
    )
    pivoted = skew_join(
        pivoted, ledger.centers.select(CENTER_ID, "cost_center_code"), [CENTER_ID]
    )
    id_columns = [*SERIES_KEY, *_LABELS, *passthrough_columns]
    return pivoted.selectExpr(
        *id_columns, *(f"amounts[{index}]" for index in range(len(pivot_columns)))
    ).toDF(*id_columns, *pivot_columns)


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Add a numeric suffix to duplicate column names, comparing case-insensitively as Spark does."""
    name_counts = Counter([*SERIES_KEY, *_LABELS])
    unique_names = []
    for name in names:
        name_counts[name.lower()] += 1
        unique_names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name} ({name_counts[name.lower()]})"
        )
    return unique_names
