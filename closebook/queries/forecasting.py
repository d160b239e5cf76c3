"""Twelve-period forecast queries for all budgets."""

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.money import zero_if_null
from closebook.jobs import forecasting as jobs
from closebook.ledger import Ledger
from closebook.operators.forecast import methods, reports, series
from closebook.operators.forecast.methods import ForecastSettings, Method
from closebook.queries.common import create_store, create_reporting_run
from closebook.schemas import BUDGET_ID, CELL_KEY, SERIES_KEY

# Seasonal factors for January to December. Planning assumes a weak Q1 and a strong Q4.
SEASONALITY = (0.9, 0.9, 0.9, 1.0, 1.0, 1.0, 0.95, 0.95, 0.95, 1.15, 1.15, 1.15)

WEIGHTED_SETTINGS = ForecastSettings(
    Method.WEIGHTED_AVERAGE, seasonality=SEASONALITY, growth=0.005
)
LINEAR_SETTINGS = ForecastSettings(Method.LINEAR_TREND)
FITTED_SETTINGS = ForecastSettings(Method.LINEAR_TREND, fitted_trend=True)
EXPONENTIAL = ForecastSettings(Method.EXPONENTIAL)
SEASONAL = ForecastSettings(Method.SEASONAL, seasonality=SEASONALITY, growth=0.06)


def rolling_forecast_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a decay-weighted average forecast with seasonality, growth and bounds."""
    return _store_forecast(spark, data_dir, WEIGHTED_SETTINGS).rows


def rolling_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a linear forecast using the mean trend of each series."""
    return _store_forecast(spark, data_dir, LINEAR_SETTINGS).rows


def rolling_forecast_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a forecast using each series' least-squares slope and return its rows joined to the new budgets."""
    forecast = _store_forecast(spark, data_dir, FITTED_SETTINGS)
    return forecast.rows.join(forecast.budgets, BUDGET_ID)


def rolling_forecast_exponential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a forecast using compound growth."""
    return _store_forecast(spark, data_dir, EXPONENTIAL).rows


def rolling_forecast_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a forecast using monthly seasonal factors."""
    return _store_forecast(spark, data_dir, SEASONAL).rows


def forecast_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weighted forecast pivoted by period name and return it pivoted by period position."""
    store = create_store(spark, data_dir, "forecast")
    ledger = store.ledger
    forecast = jobs.compute_forecast(ledger, WEIGHTED_SETTINGS)
    jobs.write_wide_forecast(store, forecast)
    return reports.pivot_by_position(
        forecast.rows, forecast.future, ledger, WEIGHTED_SETTINGS.horizon
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weighted forecast and its bounds by budget, account type and quarter."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return reports.aggregate_by_quarter(
        jobs.compute_forecast(ledger, WEIGHTED_SETTINGS).rows, ledger
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted forecast's history size and dispersion metrics per budget."""
    return jobs.compute_forecast(
        Ledger.from_parquet(spark, data_dir), WEIGHTED_SETTINGS
    ).metrics


def forecast_method_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each method's backtest error on the last three periods of each series, to select a method per budget."""
    return methods.backtest(
        _history(spark, data_dir),
        [WEIGHTED_SETTINGS, LINEAR_SETTINGS, EXPONENTIAL, SEASONAL],
    )


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical series with positions, decay weights, moving averages and residuals."""
    smoothed = series.with_smoothing(_history(spark, data_dir))
    amount = zero_if_null("amount").alias("amount")
    return smoothed.select(
        *CELL_KEY,
        "series_position",
        amount,
        "decay_weight",
        "mean_3",
        "mean_6",
        "mean_12",
        "residual"
    )


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend and year-over-year components for every observation in each series."""
    components = series.with_components(_history(spark, data_dir))
    return components.select(
        *CELL_KEY,
        "trend_component",
        "previous_amount",
        "year_ago_amount",
        "cyclical_component"
    )


def forecast_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' forecast baseline: weighted mean, mean trend and standard deviation."""
    baselines = series.baselines(_history(spark, data_dir))
    return baselines.select(
        *SERIES_KEY, "last_position", "weighted_mean", "mean_trend", "std_dev"
    )


def forecast_percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and the 5th and 95th percentiles of each series."""
    return series.compute_percentile_bands(_history(spark, data_dir))


def forecast_fitted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares trend to each series and project it one period ahead."""
    return series.fit_trends(_history(spark, data_dir))


def forecast_seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate twelve monthly seasonal factors per account from complete budget years."""
    return series.compute_seasonal_factors(_history(spark, data_dir))


def forecast_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model across all series, and compare its holdout predictions with the weighted mean."""
    return jobs.train_model(
        create_store(spark, data_dir, "forecast"), create_reporting_run()
    )


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.build_history(Ledger.from_parquet(spark, data_dir))


def _store_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings
) -> jobs.StoredForecast:
    return jobs.run_rolling_forecast(
        create_store(spark, data_dir, "forecast"),
        None,
        settings,
        run=create_reporting_run(),
    )
