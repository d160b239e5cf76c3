"""Historical time series and the statistics used for forecasting.

Lines are aggregated by period first, so a series has at most one row per calendar period regardless
of its line count. This keeps every window partition small, and all windows share one shuffle.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, percentile

from closebook.functions.money import exact_ratio, zero_if_null, safe_divide
from closebook.ledger import Ledger
from closebook.operators.calendar import PERIOD_SORT_COLUMNS
from closebook.plans.joins import skew_join
from closebook.plans.sizing import repartition_by_input_size
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, CELL_KEY, PERIOD_ID, SERIES_KEY

DECAY = 0.9
MONTHS_PER_YEAR = 12
DEFAULT_HISTORY_PERIODS = 12
DEFAULT_CONFIDENCE = 0.95

HELD_OUT_ROWS = 3
MIN_ROWS_TO_HOLD_OUT = 9

SERIES_WINDOW = f"PARTITION BY {', '.join(SERIES_KEY)}"
ORDERED_SERIES_WINDOW = f"{SERIES_WINDOW} ORDER BY {', '.join(PERIOD_SORT_COLUMNS)}"

# Least-squares fit to (1, y1) ... (n, yn). The numerators are exact, so a true zero has no rounding error.
_SUM_Y = "sum(amount)"
_SUM_XY = "sum(series_position * amount)"
_SLOPE = (
    f"12 * {_SUM_XY} - 6 * (count(*) + 1) * {_SUM_Y}",
    "count(*) * (count(*) * count(*) - 1)",
)
_INTERCEPT = (
    f"(4 * count(*) + 2) * {_SUM_Y} - 6 * {_SUM_XY}",
    "count(*) * (count(*) - 1)",
)
_NEXT_AMOUNT = (
    f"6 * {_SUM_XY} - (2 * count(*) + 4) * {_SUM_Y}",
    "count(*) * (count(*) - 1)",
)


def build_history(ledger: Ledger) -> DataFrame:
    """Return each budget's amounts from the year before its fiscal year onward, numbered by ``series_position``.

    Positions are row numbers, so missing periods leave no gap and adjustment periods count as regular steps.
    """
    lines = repartition_by_input_size(
        ledger.lines.select(*CELL_KEY, "final_amount"), *SERIES_KEY
    )
    cells = lines.groupBy(*CELL_KEY).agg(expr("ifnull(sum(final_amount), 0) AS amount"))
    cells_with_periods = skew_join(
        cells, ledger.periods.select(*PERIOD_SORT_COLUMNS), [PERIOD_ID]
    )
    return (
        skew_join(
            cells_with_periods,
            ledger.budgets.selectExpr(BUDGET_ID, "fiscal_year - 1L AS first_year"),
            [BUDGET_ID],
        )
        .filter("fiscal_year >= first_year")
        .selectExpr(
            "*", f"row_number() OVER ({ORDERED_SERIES_WINDOW}) AS series_position"
        )
        .select(*CELL_KEY, "fiscal_year", "fiscal_month", "series_position", "amount")
    )


def with_smoothing(
    history: DataFrame, history_periods: int = DEFAULT_HISTORY_PERIODS
) -> DataFrame:
    """Add decay weights, trailing moving averages over 3, 6 and 12 rows, and the residual from the 12-row average.

    ``history_periods`` is the position whose weight is 1. It does not limit the number of rows.
    """
    moving_averages = [
        f"CAST(avg(amount) OVER ({ORDERED_SERIES_WINDOW} ROWS {window_size - 1} PRECEDING) AS DECIMAL(38, 4)) AS mean_{window_size}"
        for window_size in (3, 6, 12)
    ]
    weight = f"power({DECAY}D, {history_periods:d} - series_position) AS decay_weight"
    return history.selectExpr("*", weight, *moving_averages).withColumn(
        "residual", zero_if_null("amount - mean_12")
    )


def with_components(history: DataFrame) -> DataFrame:
    """Add the trend and year-over-year components to each row, rounded to four decimals.

    The trend uses sums over the whole series but the row's position as the count, so it equals the
    least-squares slope only on the last row. Use ``fit_trends`` for the true slope.
    """
    windowed = history.selectExpr(
        "*",
        f"sum(series_position) OVER ({SERIES_WINDOW}) AS sum_x",
        f"sum(1L * series_position * series_position) OVER ({SERIES_WINDOW}) AS sum_xx",
        f"{_SUM_Y} OVER ({SERIES_WINDOW}) AS sum_y",
        f"{_SUM_XY} OVER ({SERIES_WINDOW}) AS sum_xy",
        f"CAST(lag(amount, 1, 0) OVER ({ORDERED_SERIES_WINDOW}) AS DECIMAL(38, 4)) AS previous_amount",
        f"CAST(lag(amount, {MONTHS_PER_YEAR}) OVER ({ORDERED_SERIES_WINDOW}) AS DECIMAL(38, 4)) AS year_ago_amount",
    )
    ratios = {
        "trend_component": (
            "IF(series_position = 1, 0, series_position * sum_xy - sum_x * sum_y)",
            "series_position * sum_xx - sum_x * sum_x",
        ),
        "cyclical_component": ("amount - year_ago_amount", "year_ago_amount"),
    }
    components = {
        name: coalesce(exact_ratio(*ratio, digits=38, decimals=4), expr("0BD"))
        for name, ratio in ratios.items()
    }
    return windowed.withColumns(components).drop("sum_x", "sum_xx", "sum_y", "sum_xy")


def baselines(history: DataFrame) -> DataFrame:
    """Aggregate each series into the statistics used by forecasts and their metrics. Select only the columns you need.

    Decay weights are anchored at the last row, which gives the same mean as any other anchor and avoids overflow.
    """
    weighted = with_components(with_smoothing(history)).selectExpr(
        "*",
        f"power({DECAY}D, count(*) OVER ({SERIES_WINDOW}) - series_position) AS weight",
        f"CAST(amount - min(amount) OVER ({SERIES_WINDOW}) AS DOUBLE) AS above_lowest",
    )
    weighted_mean = "sum(amount * weight) / sum(weight)"
    return weighted.groupBy(*SERIES_KEY).agg(
        expr("max(series_position) AS last_position"),
        expr(
            f"IF(max(above_lowest) = 0, double(min(amount)), {weighted_mean}) AS weighted_mean"
        ),
        safe_divide("sum(trend_component)", "count(*)").alias("mean_trend"),
        expr("stddev_samp(above_lowest) AS std_dev"),
        coalesce(safe_divide(*_SLOPE), lit(0.0)).alias("slope"),
        expr(f"max({PERIOD_ID}) AS last_period_id"),
        expr("sum(amount) AS total_amount"),
        expr("sum(abs(residual)) AS total_residual"),
    )


def fit_trends(history: DataFrame) -> DataFrame:
    """Fit a least-squares line to each series and predict one step ahead. A single-point series has a slope of 0."""
    fallback_amount = expr("CAST(min(amount) AS DOUBLE)")
    return history.groupBy(*SERIES_KEY).agg(
        expr("count(*) AS point_count"),
        coalesce(safe_divide(*_SLOPE), lit(0.0)).alias("slope"),
        coalesce(safe_divide(*_INTERCEPT), fallback_amount).alias("intercept"),
        coalesce(safe_divide(*_NEXT_AMOUNT), fallback_amount).alias("next_amount"),
    )


def compute_percentile_bands(
    history: DataFrame, confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Compute each series' exact, interpolated median and its percentiles at ``1 - confidence`` and ``confidence``."""
    percentiles = [float(1 - Decimal(str(confidence))), 0.5, confidence]
    return (
        history.groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) AS point_count"),
            percentile(expr("double(amount)"), percentiles).alias("bands"),
        )
        .selectExpr(
            "*",
            "bands[0] AS lower_band",
            "bands[1] AS median_amount",
            "bands[2] AS upper_band",
        )
        .drop("bands")
    )


def compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute 12 monthly factors per account, normalized to a mean of 1, using only the complete years of each series."""
    months = range(1, MONTHS_PER_YEAR + 1)
    month_columns = [f"month_{month}" for month in months]
    complete_years = (
        history.groupBy(*SERIES_KEY, "fiscal_year")
        .agg(
            *(
                expr(
                    f"sum(IF(fiscal_month = {month}, abs(amount), NULL)) AS month_{month}"
                )
                for month in months
            )
        )
        .dropna(subset=month_columns)
    )
    account_totals = complete_years.groupBy(ACCOUNT_ID).agg(
        expr("count(*) AS series_years"),
        *(expr(f"sum({name}) AS {name}") for name in month_columns),
    )
    monthly_totals = account_totals.selectExpr(
        "*",
        f"{' + '.join(month_columns)} AS yearly",
        f"posexplode(array({', '.join(month_columns)})) AS (index, monthly)",
    )
    return monthly_totals.select(
        ACCOUNT_ID,
        expr("index + 1 AS fiscal_month"),
        coalesce(safe_divide(f"{MONTHS_PER_YEAR} * monthly", "yearly"), lit(1.0)).alias(
            "seasonal_factor"
        ),
        "series_years",
    )


def with_hold_out(history: DataFrame) -> DataFrame:
    """Keep the series long enough for a holdout split and add ``step_ahead``, which numbers the trailing holdout rows from 1."""
    return (
        history.selectExpr(
            "*", f"CAST(count(*) OVER ({SERIES_WINDOW}) AS INT) AS series_length"
        )
        .filter(f"series_length >= {MIN_ROWS_TO_HOLD_OUT}")
        .selectExpr(
            *history.columns,
            f"series_position - series_length + {HELD_OUT_ROWS} AS step_ahead",
        )
    )
