"""Store rolling forecasts as separate budgets and train the forecast regression model."""

from collections.abc import Collection
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from closebook.errors import Refused
from closebook.jobs.lines import StagedLines, write_lines
from closebook.ledger import Ledger
from closebook.operators import posting
from closebook.operators.forecast import learned, methods, reports, series
from closebook.operators.forecast.methods import ForecastSettings, Method
from closebook.plans.staging import run_concurrently, stage
from closebook.plans.stripes import SaltBuckets
from closebook.run import Run
from closebook.schemas import BUDGET_ID, BUDGETS, LINES, PERIOD_ID
from closebook.sources.store import Append, LedgerStore, Overwrite

METRICS = "forecast_metrics"
WIDE_FORECAST = "forecast_by_period_name"
SEASONAL_PROFILE = "forecast_model_seasonal_profile"
MODEL_ERRORS = "forecast_model_errors"


class OutputFormat(StrEnum):
    """The format in which a forecast is returned."""

    DETAIL = "DETAIL"
    PIVOT = "PIVOT"
    SUMMARY = "SUMMARY"


@dataclass(frozen=True)
class Forecast:
    """Forecast ``rows``, per-series ``baselines``, and per-budget ``future`` periods and ``metrics``."""

    rows: DataFrame
    baselines: DataFrame
    future: DataFrame
    metrics: DataFrame


@dataclass(frozen=True)
class StoredForecast:
    """Forecast ``rows`` in the requested format. ``budgets`` maps each base budget to its ``forecast_budget_id``."""

    rows: DataFrame
    budgets: DataFrame


def compute_forecast(ledger: Ledger, settings: ForecastSettings) -> Forecast:
    """Forecast every budget in a ledger without writing to the store. Budget lines are scanned once."""
    baselines_df = stage(
        series.baselines(series.build_history(ledger)).select(
            *settings.baseline_columns
        )
    )
    future_periods_df = stage(
        methods.get_future_periods(baselines_df, ledger.periods, settings.horizon)
    )
    forecast_df = methods.project_forecast(baselines_df, future_periods_df, settings)
    return Forecast(
        forecast_df,
        baselines_df,
        future_periods_df,
        reports.metrics(ledger.budgets, baselines_df, forecast_df, settings),
    )


def run_rolling_forecast(
    store: LedgerStore,
    budget_ids: Collection[int] | None,
    settings: ForecastSettings,
    output_format: OutputFormat = OutputFormat.DETAIL,
    run: Run | None = None,
) -> StoredForecast:
    """Forecast the given budgets (all if ``None``) and store each as a DRAFT budget linked to its base budget.

    Each non-null forecast becomes a budget line. Raises ``Refused`` if a forecast overflows the amount type,
    a budget is unknown, or the weighted average method has no growth rate, without which it diverges.
    """
    run, output_format = run or Run(), OutputFormat(output_format)
    ledger = store.ledger.for_budgets(budget_ids)
    if settings.method == Method.WEIGHTED_AVERAGE and settings.growth is None:
        raise Refused("The weighted method needs a growth rate")
    forecast = compute_forecast(ledger, settings)
    (headers_df, staged_lines), staged_metrics = run_concurrently(
        store.spark,
        lambda: _write(store, ledger, forecast, settings, run),
        lambda: store.write_ahead(Append(METRICS, run.tag(forecast.metrics), "json")),
    )
    if staged_lines.without_amount:
        overflow_df = forecast.rows.filter(
            f"forecast_amount IS NOT NULL AND {reports.STORED_AMOUNT} IS NULL"
        )
        raise Refused(f"A forecast is too large to store: {overflow_df.first()}")
    store.commit(Append(BUDGETS.name, headers_df), staged_lines.written, staged_metrics)
    budgets_df = headers_df.selectExpr(
        f"base_budget_header_id AS {BUDGET_ID}", f"{BUDGET_ID} AS forecast_budget_id"
    )
    return StoredForecast(_format_output(forecast, output_format, ledger), budgets_df)


def write_wide_forecast(store: LedgerStore, forecast: Forecast) -> None:
    """Write a forecast pivoted to one column per period name, for use in spreadsheets."""
    store.commit(
        Overwrite(
            WIDE_FORECAST,
            reports.pivot_by_period_name(forecast.rows, forecast.future, store.ledger),
        )
    )


def train_model(store: LedgerStore, run: Run | None = None) -> DataFrame:
    """Train and save the regression model, record its errors against the baseline, and return holdout predictions."""
    run = run or Run()
    model = learned.train_and_predict(series.build_history(store.ledger))
    model_path = f"{store.folder}/forecast_model/{run.run_id}"
    model.regression.save(model_path)
    errors_df = run.tag(learned.compute_mean_errors(model.predictions)).withColumn(
        "model_path", lit(model_path)
    )
    store.commit(
        Append(SEASONAL_PROFILE, run.tag(model.seasonal_profile)),
        Append(MODEL_ERRORS, errors_df, "json"),
    )
    return model.predictions


def _format_output(
    forecast: Forecast, output_format: OutputFormat, ledger: Ledger
) -> DataFrame:
    if output_format == OutputFormat.PIVOT:
        return reports.pivot_by_period_name(forecast.rows, forecast.future, ledger)
    return (
        reports.aggregate_by_quarter(forecast.rows, ledger)
        if output_format == OutputFormat.SUMMARY
        else forecast.rows
    )


def _build_forecast_headers(
    ledger: Ledger, forecast: Forecast, settings: ForecastSettings, run: Run
) -> DataFrame:
    last_periods_df = forecast.future.groupBy(BUDGET_ID).agg(
        expr(f"max({PERIOD_ID}) AS last_period_id")
    )
    return posting.build_derived_headers(
        ledger.budgets.join(last_periods_df, BUDGET_ID),
        run,
        budget_code=expr(f"concat(budget_code, '_FORECAST_{run.day:%Y%m%d}')"),
        budget_name=expr("concat(budget_name, ' - Rolling Forecast')"),
        budget_type=lit("ROLLING"),
        scenario_type=lit("FORECAST"),
        end_period_id=col("last_period_id"),
        notes=lit(f"{settings.method} forecast of run {run.run_id}"),
    )


def _write(
    store: LedgerStore,
    ledger: Ledger,
    forecast: Forecast,
    settings: ForecastSettings,
    run: Run,
) -> tuple[DataFrame, StagedLines]:
    """Build the forecast budget headers and stage their lines. Amounts that overflow are written as null."""
    partition_sizes_df = (
        forecast.baselines.groupBy(BUDGET_ID).count().join(forecast.future, BUDGET_ID)
    )
    headers_df, salt_buckets, last_id = run_concurrently(
        store.spark,
        lambda: store.assign_ids(
            BUDGETS,
            _build_forecast_headers(ledger, forecast, settings, run),
            order=["base_budget_header_id"],
        ),
        lambda: SaltBuckets.of(
            partition_sizes_df.selectExpr(
                f"{BUDGET_ID} AS base_budget_header_id", PERIOD_ID, "count"
            )
        ),
        lambda: store.last_id(LINES),
    )
    amounts_df = posting.move_to_derived_budgets(
        forecast.rows.filter("forecast_amount IS NOT NULL"), headers_df
    )
    lines_df = posting.build_budget_lines(
        posting.assign_line_ids(amounts_df, salt_buckets, last_id),
        run,
        original_amount=expr(reports.STORED_AMOUNT),
        spread_method_code=lit(str(settings.method)),
        source_system=lit("ROLLING_FORECAST"),
        source_reference=lit(run.run_id),
    )
    return headers_df, write_lines(store, Append(LINES.name, lines_df), last_id)
