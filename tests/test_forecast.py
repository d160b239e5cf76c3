import json
from decimal import Decimal

import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import expr

from closebook import Ledger, LedgerStore, Refused
from closebook.jobs import forecasting
from closebook.jobs.forecasting import OutputFormat
from closebook.operators.forecast import learned, methods, series
from closebook.operators.forecast.methods import ForecastSettings, Method
from closebook.plans import sizing
from closebook.plans.staging import stage
from closebook.schemas import BUDGET_ID, CELL_KEY, PERIOD_ID
from tests.comparing import get_shuffle_partition_counts
from tests.rows import budget_line, new_run, period, make_company_tables, values


def make_budget_tables(*amounts: object) -> dict:
    lines = [
        budget_line(1, 4000, 100, period_id, amount)
        for period_id, amount in enumerate(amounts, start=1)
    ]
    return make_company_tables(
        periods=[period(month, is_closed=month == 5) for month in range(1, 14)],
        lines=lines,
    )


def test_statistics_of_increasing_series(make_ledger):
    history = series.build_history(make_ledger(**make_budget_tables(100, 110, 120)))
    components = series.with_components(series.with_smoothing(history))
    assert values(components, PERIOD_ID, "trend_component", "residual") == [
        (1, 0, 0),
        (2, Decimal("77.5"), 5),
        (3, 10, 10),
    ]
    [baseline] = values(
        series.baselines(history), "weighted_mean", "mean_trend", "std_dev"
    )
    assert baseline == pytest.approx((300 / 2.71, 87.5 / 3, 10))
    assert values(series.compute_percentile_bands(history))[0][-3:] == pytest.approx(
        (101, 110, 119)
    )
    assert values(series.fit_trends(history), "slope", "intercept", "next_amount") == [
        (10, 90, 130)
    ]


def test_zero_valued_statistics_have_no_rounding_error(make_ledger):
    constant_series = series.build_history(
        make_ledger(**make_budget_tables(*["987654321098765.4321"] * 7))
    )
    assert values(series.baselines(constant_series), "slope", "std_dev") == [(0, 0)]
    zero_intercept_series = series.build_history(
        make_ledger(**make_budget_tables("0.1", "0.2", "0.3"))
    )
    assert values(series.fit_trends(zero_intercept_series), "intercept") == [0]


def test_one_step_ahead_forecast_for_each_method(make_ledger):
    ledger = make_ledger(**make_budget_tables(100, 110, 120))
    baselines = stage(series.baselines(series.build_history(ledger)))
    future_periods = stage(
        methods.get_future_periods(baselines, ledger.periods, horizon=1)
    )
    expected = {
        ForecastSettings(growth=0.05): (116.2362, 91.1011, 130.3011),
        ForecastSettings(): (3339.4834, 91.1011, 130.3011),
        ForecastSettings(Method.LINEAR_TREND): (227.3678, 88.5609, 132.8413),
        ForecastSettings(Method.LINEAR_TREND, fitted_trend=True): (
            150.7011,
            88.5609,
            132.8413,
        ),
        ForecastSettings(Method.EXPONENTIAL): (112.9151, 88.5609, 132.8413),
        ForecastSettings(Method.SEASONAL, seasonality=(1, 1, 1, 1.2), growth=0.12): (
            134.1697,
            88.5609,
            132.8413,
        ),
        ForecastSettings(Method.LEVEL): (110.7011, 88.5609, 132.8413),
    }
    for settings, expected_forecast in expected.items():
        [row] = values(methods.project_forecast(baselines, future_periods, settings))
        assert row[-3:] == pytest.approx(expected_forecast, abs=5e-5)


def test_forecast_is_stored_as_draft_linked_to_base_budget(make_store):
    store = make_store(**make_budget_tables(100, 110, 120))
    forecast = forecasting.run_rolling_forecast(
        store, [1], ForecastSettings(Method.SEASONAL), run=new_run()
    )
    assert values(forecast.rows.filter("forecast_amount IS NULL"), PERIOD_ID) == [13]

    header = store.ledger.budgets.filter("base_budget_header_id = 1").first()
    assert (header.budget_code, header.status_code, header.end_period_id) == (
        "B1_FORECAST_20260630",
        "DRAFT",
        13,
    )
    assert (header.budget_type, header.scenario_type) == ("ROLLING", "FORECAST")
    assert values(forecast.budgets) == [(1, header[BUDGET_ID])]
    lines = store.ledger.lines.filter(f"{BUDGET_ID} = {header[BUDGET_ID]}")
    assert values(lines, PERIOD_ID) == [4, *range(6, 13)]
    stored_values = set(
        values(lines, "final_amount", "source_system", "spread_method_code")
    )
    assert stored_values == {(Decimal("110.7011"), "ROLLING_FORECAST", "SEASONAL")}
    assert len(set(values(store.ledger.lines, "budget_line_item_id"))) == 11

    metrics = json.loads(store.table(forecasting.METRICS).first().metrics_json)
    assert (
        metrics.items()
        >= {"history_points": 3, "forecast_points": 9, "unstored_points": 1}.items()
    )
    assert (metrics["mean_absolute_residual"], metrics["history_std_dev"]) == (5, 10)
    with pytest.raises(Refused):
        forecasting.run_rolling_forecast(store, [99], ForecastSettings(Method.LEVEL))


def test_forecast_write_is_atomic(make_store):
    store = make_store(**make_budget_tables(10**6, 2 * 10**6))
    for growth, expected_error in ((None, "growth rate"), (10**4, "too large")):
        with pytest.raises(Refused, match=expected_error):
            forecasting.run_rolling_forecast(
                store, None, ForecastSettings(horizon=3, growth=growth)
            )
    assert store.version == 0
    quarterly_summary = forecasting.run_rolling_forecast(
        store, None, ForecastSettings(horizon=3, growth=1), OutputFormat.SUMMARY
    )
    assert values(quarterly_summary.rows, "fiscal_quarter") == [1, 2]
    assert values(store.ledger.lines.filter(f"{BUDGET_ID} != 1"), PERIOD_ID) == [
        3,
        4,
        6,
    ]


def test_wide_forecast_uses_period_names_as_columns(make_store):
    names = ["Jan", "Mar", "Feb.", "Mar", "mar"]
    periods = [
        period(month, period_name=name) for month, name in enumerate(names, start=1)
    ]
    store = make_store(**make_budget_tables(10) | {"periods": periods})
    settings = ForecastSettings(Method.LEVEL)
    forecasting.write_wide_forecast(
        store, forecasting.compute_forecast(store.ledger, settings)
    )
    pivot_output = forecasting.run_rolling_forecast(
        store, [1], settings, OutputFormat.PIVOT
    ).rows
    for wide_forecast in (store.table(forecasting.WIDE_FORECAST), pivot_output):
        assert list(wide_forecast.first().asDict().items())[-3:] == [
            ("Feb.", 10),
            ("Mar", 20),
            ("mar (2)", 10),
        ]


def test_trained_model_outperforms_weighted_mean_and_is_saved(
    spark, sample_data, tmp_path
):
    store = LedgerStore(spark, tmp_path, seed=sample_data / "sf0.01")
    predictions = forecasting.train_model(store).collect()

    def compute_smape(column: str) -> float:
        pairs = [(row[column], float(row.actual_amount)) for row in predictions]
        return sum(
            abs(predicted - actual) / (abs(predicted) + abs(actual) or 1)
            for predicted, actual in pairs
        ) / len(pairs)

    assert compute_smape("predicted_amount") <= 0.9 * compute_smape("baseline_amount")
    report = store.table(forecasting.MODEL_ERRORS).first()
    assert report.model_error == pytest.approx(compute_smape("predicted_amount"))
    assert LinearRegressionModel.load(report.model_path).numFeatures == len(
        learned.FEATURES
    )


def test_held_out_amounts_and_partitioning_do_not_change_predictions(
    spark, sample_data
):
    original_history = stage(
        series.with_hold_out(
            series.build_history(Ledger.from_parquet(spark, sample_data / "sf0.001"))
        )
    )
    modified_history = original_history.withColumn(
        "amount", expr("IF(step_ahead > 0, 7 - amount, amount)")
    ).repartition(5)
    original_predictions, modified_predictions = (
        values(
            learned.train_and_predict(history.drop("step_ahead")).predictions,
            *CELL_KEY,
            "predicted_amount",
        )
        for history in (original_history, modified_history)
    )
    assert original_predictions
    assert original_predictions == modified_predictions


def test_series_are_shuffled_once_with_partition_count_based_on_input_size(
    make_ledger, monkeypatch
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 100)
    factors = series.compute_seasonal_factors(
        series.build_history(make_ledger(**make_budget_tables(*[1] * 6, *[3] * 6)))
    )
    num_series_partitions, _num_account_partitions = get_shuffle_partition_counts(
        factors
    )
    assert num_series_partitions > 32
    assert values(factors, "seasonal_factor") == [0.5] * 6 + [1.5] * 6
