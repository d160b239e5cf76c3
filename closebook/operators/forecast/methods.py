"""Forecast formulas, their bounds, and a backtest for comparing them."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closebook.operators import calendar
from closebook.operators.forecast import series
from closebook.plans.joins import skew_join
from closebook.schemas import BUDGET_ID, CELL_KEY, SERIES_KEY

_DEFAULT_COMPOUND_GROWTH = 0.02
_Z_SCORE_95 = 1.96
_FLAT_BOUNDS = (0.8, 1.2)


class Method(StrEnum):
    """Forecast methods.

    W is the weighted mean, B the trend, L the last position, k the step, s the seasonal factor and g the growth rate.
    """

    WEIGHTED_AVERAGE = "WEIGHTED_AVERAGE"
    """W * s * (1 + g)^k. The growth rate defaults to B, which is only reasonable for very small amounts."""
    LINEAR_TREND = "LINEAR_TREND"
    """W + B * (L + k)."""
    EXPONENTIAL = "EXPONENTIAL"
    """W * (1 + g)^k. The growth rate defaults to 2 percent."""
    SEASONAL = "SEASONAL"
    """W * s * (1 + g * k / 12). The forecast is null for months without a seasonal factor."""
    LEVEL = "LEVEL"
    """W."""


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast configuration. ``seasonality`` starts at month 1. ``fitted_trend`` uses the least-squares slope for B."""

    method: Method = Method.WEIGHTED_AVERAGE
    horizon: int = 12
    history_periods: int = series.DEFAULT_HISTORY_PERIODS
    seasonality: Sequence[float] = (1.0,) * series.MONTHS_PER_YEAR
    growth: float | None = None
    fitted_trend: bool = False

    def __post_init__(self) -> None:
        Method(self.method)

    @property
    def trend_column(self) -> str:
        """The ``series.baselines`` column used as the trend B."""
        return "slope" if self.fitted_trend else "mean_trend"

    @property
    def baseline_columns(self) -> list[str]:
        """The ``series.baselines`` columns required by this forecast and its metrics."""
        trend_columns = [self.trend_column] if self.trend_column in self.formula else []
        stat_columns = [
            "last_position",
            "last_period_id",
            "weighted_mean",
            "std_dev",
            "total_amount",
            "total_residual",
        ]
        return [*SERIES_KEY, *stat_columns, *trend_columns]

    @property
    def formula(self) -> str:
        """The forecast as a SQL expression over the baseline columns, ``fiscal_month`` and ``step_ahead``."""
        factors = ", ".join(f"{float(factor)!r}D" for factor in self.seasonality)
        seasonal_factor = (
            f"get(CAST(array({factors}) AS ARRAY<DOUBLE>), fiscal_month - 1)"
        )

        def build_growth_expr(default: object) -> str:
            return f"CAST({default if self.growth is None else float(self.growth)} AS DOUBLE)"

        return {
            Method.WEIGHTED_AVERAGE: (
                f"weighted_mean * ifnull({seasonal_factor}, 1) * power(1 + {build_growth_expr(self.trend_column)}, step_ahead)"
            ),
            Method.LINEAR_TREND: f"weighted_mean + {self.trend_column} * (last_position + step_ahead)",
            Method.EXPONENTIAL: f"weighted_mean * power(1 + {build_growth_expr(_DEFAULT_COMPOUND_GROWTH)}, step_ahead)",
            Method.SEASONAL: f"weighted_mean * {seasonal_factor} * (1 + {build_growth_expr(0)} * step_ahead / {series.MONTHS_PER_YEAR})",
            Method.LEVEL: "weighted_mean",
        }[self.method]

    @property
    def bounds(self) -> tuple[str, str]:
        """The lower and upper bounds as SQL expressions, centered on the weighted mean rather than the forecast."""
        if self.method == Method.WEIGHTED_AVERAGE:
            margin = f"{_Z_SCORE_95}D * std_dev * sqrt(step_ahead)"
            return f"weighted_mean - {margin}", f"weighted_mean + {margin}"
        lower, upper = _FLAT_BOUNDS
        return f"weighted_mean * {lower}D", f"weighted_mean * {upper}D"


def get_future_periods(
    baselines: DataFrame, periods: DataFrame, horizon: int
) -> DataFrame:
    """Return each budget's next ``horizon`` open periods after the latest period in any of its series."""
    last_periods = baselines.groupBy(BUDGET_ID).agg(
        expr("max(last_period_id) AS last_period_id")
    )
    return calendar.get_next_open_periods(last_periods, periods, horizon)


def project_forecast(
    baselines: DataFrame, future_periods: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Compute the unrounded forecast and bounds for each series and each future period of its budget."""
    lower, upper = settings.bounds
    return skew_join(baselines, future_periods, [BUDGET_ID]).selectExpr(
        *CELL_KEY,
        "step_ahead",
        f"{settings.formula} AS forecast_amount",
        f"{lower} AS lower_bound",
        f"{upper} AS upper_bound",
    )


def backtest(history: DataFrame, candidates: Sequence[ForecastSettings]) -> DataFrame:
    """Compute the mean absolute error on the holdout rows for each budget and method."""
    split_history = series.with_hold_out(history)
    training_baselines = series.baselines(split_history.filter("step_ahead <= 0"))
    stack_args = ", ".join(
        f"'{settings.method}', {settings.formula}" for settings in candidates
    )
    return (
        split_history.filter("step_ahead > 0")
        .join(training_baselines, SERIES_KEY)
        .selectExpr(
            BUDGET_ID,
            "amount",
            f"stack({len(candidates)}, {stack_args}) AS (forecast_method, prediction)",
        )
        .filter("prediction IS NOT NULL")
        .groupBy(BUDGET_ID, "forecast_method")
        .agg(
            expr("count(*) AS point_count"),
            expr("avg(abs(prediction - amount)) AS mean_absolute_error"),
        )
    )
