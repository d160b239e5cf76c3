"""Fiscal calendar lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, min_by, struct

from closebook.plans.joins import join_ranges, skew_join
from closebook.plans.ordering import top_n_per_group
from closebook.schemas import BUDGET_ID, PERIOD_ID

PERIOD_SORT_COLUMNS = ["fiscal_year", "fiscal_month", PERIOD_ID]


def with_period_of_date(df: DataFrame, date_col: str, periods: DataFrame) -> DataFrame:
    """Add ``dated_period_id``, the lowest id among the periods containing the date in ``date_col``.

    Dates outside the calendar fall back to the lowest period id overall and are flagged with ``used_fallback``.
    """
    period_by_date = (
        periods.filter("period_start_date <= period_end_date")
        .selectExpr(
            PERIOD_ID,
            f"explode(sequence(period_start_date, period_end_date)) AS {date_col}",
        )
        .groupBy(date_col)
        .agg(expr("min(fiscal_period_id) AS dated_period_id"))
    )
    fallback_period_id = periods.selectExpr("min(fiscal_period_id)").scalar()
    return skew_join(df, period_by_date, [date_col], "left").withColumns(
        {
            "dated_period_id": coalesce("dated_period_id", fallback_period_id),
            "used_fallback": isnull("dated_period_id"),
        }
    )


def get_next_open_periods(
    last_periods: DataFrame, periods: DataFrame, num_periods: int
) -> DataFrame:
    """Return each budget's first ``num_periods`` open periods with an id above ``last_period_id``, ranked as ``step_ahead``."""
    later_periods = join_ranges(
        periods.filter("NOT is_closed").select(
            *PERIOD_SORT_COLUMNS, "fiscal_quarter", "period_name"
        ),
        col(PERIOD_ID),
        last_periods.select(BUDGET_ID, "last_period_id"),
        low=expr("last_period_id + 1"),
        high=lit(None),
    )
    return top_n_per_group(
        later_periods.drop("last_period_id"),
        "step_ahead",
        [BUDGET_ID],
        PERIOD_SORT_COLUMNS,
        num_periods,
    )


def get_earliest_open_period(periods: DataFrame) -> int | None:
    """Return the id of the earliest open non-adjustment period, or None if there is none."""
    candidates = periods.filter("NOT is_closed AND NOT is_adjustment_period")
    return candidates.select(min_by(PERIOD_ID, struct(*PERIOD_SORT_COLUMNS))).first()[0]
