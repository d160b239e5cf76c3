"""A global forecast model trained across all series.

The weighted mean is sensitive to outliers, and a short series has no history for the months being
forecast. This model therefore uses the median as a series' level and estimates seasonality from other
cost centers with the same account. A regression learns the weights for seasonality and recent drift
by predicting the last observed rows of each series from the preceding rows.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from closebook.operators.forecast import series
from closebook.operators.forecast.series import (
    HELD_OUT_ROWS,
    ORDERED_SERIES_WINDOW,
    MONTHS_PER_YEAR,
    SERIES_WINDOW,
)
from closebook.plans.joins import skew_join
from closebook.plans.staging import stage
from closebook.schemas import ACCOUNT_ID, CELL_KEY, CENTER_ID, PERIOD_ID, SERIES_KEY

FEATURES = {
    "season": "season",
    "drift": "IF(is_flat, 0, drift)",
    "step_change": "IF(is_flat, drift, 0)",
    "distance": f"IF(is_flat, 0, distance / {MONTHS_PER_YEAR})",
}

_RECENT_ROWS = 5
_INLIER_RATIO_RANGE = "BETWEEN 0.05 AND 2.5"
_MAX_LOG_RESIDUAL = 0.5
_PRIOR_OBSERVATIONS = 0.5
_RIDGE_PENALTY = 1e-4
_ACCOUNT_MONTH_KEY = [ACCOUNT_ID, "fiscal_month"]


@dataclass(frozen=True)
class LearnedForecast:
    """A trained model (regression and seasonal profile) and its holdout predictions."""

    regression: LinearRegressionModel
    seasonal_profile: DataFrame
    predictions: DataFrame


def train_and_predict(history: DataFrame) -> LearnedForecast:
    """Hold out the last rows of each sufficiently long series, train on the rest, and predict the holdout rows."""
    history_with_stats = stage(_with_series_stats(series.with_hold_out(history)))
    profile = stage(_build_seasonal_profile(history_with_stats))
    examples = stage(_build_examples(_with_seasonal_lift(history_with_stats, profile)))
    features = array_to_vector(expr(f"array({', '.join(FEATURES.values())})")).alias(
        "features"
    )

    is_inlier = f"abs(label - season) <= {_MAX_LOG_RESIDUAL}"
    training = examples.filter(f"step_ahead <= 0 AND {is_inlier}").select(
        features, "label"
    )
    # A single all-zero example keeps the training set non-empty when no series is long enough.
    zero_example = history.sparkSession.range(1).select(
        array_to_vector(lit([0.0] * len(FEATURES))), lit(0.0)
    )
    regression = LinearRegression(
        solver="normal", fitIntercept=False, regParam=_RIDGE_PENALTY
    ).fit(training.union(zero_example))

    # Round to remove floating-point noise, which depends on the order in which task results are summed.
    predictions = regression.transform(
        examples.filter("step_ahead > 0").select("*", features)
    ).selectExpr(
        *CELL_KEY,
        "CAST(amount AS DECIMAL(38, 4)) AS actual_amount",
        "baseline_amount",
        "ifnull(level, 0) * exp(round(prediction, 6)) AS predicted_amount",
    )
    return LearnedForecast(regression, profile, predictions)


def compute_mean_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean of ``|prediction - actual| / (|prediction| + |actual|)`` for the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS point_count",
        *(
            f"avg(ifnull(try_divide(abs({column} - actual_amount), abs({column}) + abs(actual_amount)), 0)) AS {name}"
            for name, column in {
                "model_error": "predicted_amount",
                "baseline_error": "baseline_amount",
            }.items()
        ),
    )


def _with_series_stats(split_history: DataFrame) -> DataFrame:
    """Add ``is_flat`` and ``lift``, the log ratio to the series median. Both are computed without the holdout rows."""
    return (
        split_history.selectExpr(
            "*", "IF(step_ahead <= 0 AND amount != 0, double(amount), NULL) AS known"
        )
        .selectExpr(
            "*", f"int(known = lag(known) OVER ({ORDERED_SERIES_WINDOW})) AS repeats"
        )
        .selectExpr(
            "*",
            f"try_divide(known, median(known) OVER ({SERIES_WINDOW})) AS relative",
            f"ifnull(avg(repeats) OVER ({SERIES_WINDOW}) >= 0.3, false) AS is_flat",
        )
        .selectExpr(
            *CELL_KEY,
            "fiscal_month",
            "step_ahead",
            "amount",
            "known",
            "is_flat",
            f"IF(relative {_INLIER_RATIO_RANGE} AND NOT is_flat, CAST(ln(relative) AS DECIMAL(8, 6)), NULL) AS lift",
        )
    )


def _build_seasonal_profile(history: DataFrame) -> DataFrame:
    """Aggregate lift by account and month, with the month's mean lift across all accounts as a fallback."""
    profile = history.groupBy(*_ACCOUNT_MONTH_KEY).agg(
        expr("sum(lift) AS total_lift"), expr("count(lift) AS observations")
    )
    monthly_lift = profile.groupBy("fiscal_month").agg(
        expr(
            "ifnull(double(try_divide(sum(total_lift), sum(observations))), 0) AS month_lift"
        )
    )
    return skew_join(profile, monthly_lift, ["fiscal_month"])


def _with_seasonal_lift(history: DataFrame, profile: DataFrame) -> DataFrame:
    """Add the expected lift for each row's month, excluding the row's own cost center across all budgets."""
    center_lift = history.groupBy(*_ACCOUNT_MONTH_KEY, CENTER_ID).agg(
        expr("sum(lift) AS own_lift"), expr("count(lift) AS own_count")
    )
    leave_one_out_lift = (
        f"(double(ifnull(total_lift, 0) - ifnull(own_lift, 0)) + {_PRIOR_OBSERVATIONS} * month_lift)"
        f" / (observations - own_count + {_PRIOR_OBSERVATIONS})"
    )
    return skew_join(
        skew_join(history, center_lift, [*_ACCOUNT_MONTH_KEY, CENTER_ID]),
        profile,
        _ACCOUNT_MONTH_KEY,
    ).selectExpr(
        *history.columns,
        f"IF(is_flat AND fiscal_month <= {MONTHS_PER_YEAR}, 0, {leave_one_out_lift}) AS season",
    )


def _build_examples(history_with_seasonality: DataFrame) -> DataFrame:
    """Build examples from the holdout rows and the rows just before them, with level and drift as of each forecast origin."""

    def build_stats_expr(origin: int) -> str:
        def build_level_expr(condition: str) -> str:
            return f"median(IF({condition}, known / exp(season), NULL))"

        return (
            f"struct({build_level_expr(f'step_ahead <= {origin}')} AS level,"
            f" {build_level_expr(f'step_ahead BETWEEN {origin - _RECENT_ROWS + 1} AND {origin}')} AS recent,"
            f" avg(IF(step_ahead <= {origin}, step_ahead, NULL)) AS middle)"
        )

    weight = f"IF(step_ahead <= 0, power({series.DECAY}D, -step_ahead), NULL)"
    row_struct = f"struct({PERIOD_ID}, step_ahead, amount, season, is_flat)"
    return (
        history_with_seasonality.groupBy(*SERIES_KEY)
        .agg(
            expr(f"{build_stats_expr(-HELD_OUT_ROWS)} AS in_training"),
            expr(f"{build_stats_expr(0)} AS in_prediction"),
            expr(f"sum(amount * {weight}) / sum({weight}) AS baseline_amount"),
            expr(
                f"collect_list(IF(step_ahead > {-HELD_OUT_ROWS}, {row_struct}, NULL)) AS last_rows"
            ),
        )
        .selectExpr("*", "inline(last_rows)")
        .selectExpr("*", "IF(step_ahead > 0, in_prediction, in_training) AS past")
        .selectExpr("*", "try_divide(past.recent, past.level) AS moved")
        .selectExpr(
            *CELL_KEY,
            "step_ahead",
            "amount",
            "baseline_amount",
            "season",
            "is_flat",
            "past.level",
            f"IF(moved {_INLIER_RATIO_RANGE}, ln(moved), 0) AS drift",
            "step_ahead - past.middle AS distance",
            "ln(try_divide(amount, past.level)) AS label",
        )
    )
