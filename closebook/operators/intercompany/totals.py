"""Counts and variances of intercompany pairs, computed without materializing the pairs.

The number of pairs per account is quadratic in its entities. Once the balances are sorted, however, those that offset
a given balance within a tolerance form a contiguous range. Prefix sums at a few range boundaries then give all of
that balance's pair metrics, at the cost of a single sort.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from closebook.functions.money import total
from closebook.operators.intercompany.balances import (
    BALANCE_KEY,
    ENTITY,
    PARTNER,
    Tolerance,
)
from closebook.plans.joins import skew_join
from closebook.plans.ordering import stage_sorted_slices, with_preceding_sums
from closebook.plans.staging import stage
from closebook.schemas import ACCOUNT_ID, BUDGET_ID

# Groups balances that can be paired: those on an account or partnered with it, separately for each side of the pair.
_POOL_KEY = [BUDGET_ID, "is_first", "pool_id"]

# Each boundary's position among the sorted balances, and whether it sorts before (-1) or after (1) equal amounts.
_RANGE_BOUNDS = {
    "too_low": ("0 - own - allowance", -1),
    "below": ("0 - own", -1),
    "not_above": ("0 - own", 1),
    "not_too_high": ("allowance - own", 1),
    "whole": ("NULL", 1),
}

_METRICS_FROM_BOUNDS = {
    "total_pairs": "whole.faced - IF(own = 0, not_above.faced - below.faced, 0)",
    "unreconciled_pairs": "whole.faced - not_too_high.faced + too_low.faced",
    "total_variance": "whole.net - not_above.net - below.net",
    "unreconciled_variance": "whole.net - not_too_high.net - too_low.net",
}


def summary(
    budgets: DataFrame, balances: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Compute counts by status and variance totals per budget for the pairs ``pair_balances`` would produce."""
    metrics = (
        _compute_balance_metrics(balances, tolerance, both_sides=False)
        .groupBy(BUDGET_ID)
        .agg(
            F.expr("sum(total_pairs) AS total_pairs"),
            F.expr("sum(total_pairs - unreconciled_pairs) AS reconciled_pairs"),
            F.expr("sum(unreconciled_pairs) AS unreconciled_pairs"),
            *(
                total(name).alias(name)
                for name in ("total_variance", "unreconciled_variance")
            ),
        )
    )
    return (
        budgets.select(BUDGET_ID)
        .join(metrics, BUDGET_ID, "left")
        .fillna(0, metrics.columns[1:])
    )


def compute_exposure(entities_by_budget: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute the pair count and absolute variance per budget and entity, over both sides of ``pair_balances``."""
    exposure = (
        _compute_balance_metrics(balances, Tolerance(), both_sides=True)
        .filter("total_pairs > 0")
        .groupBy(BUDGET_ID, ENTITY)
        .agg(
            F.expr("sum(total_pairs) AS pair_count"),
            total("total_variance").alias("total_variance"),
        )
    )
    return entities_by_budget.join(exposure, [BUDGET_ID, ENTITY], "left").fillna(
        0, ["pair_count"]
    )


def _compute_balance_metrics(
    balances: DataFrame, tolerance: Tolerance, both_sides: bool
) -> DataFrame:
    """Compute each balance's metrics as the first side of its pairs and, with ``both_sides``, also as the second."""
    sides = "true, false" if both_sides else "true"
    balances_by_side = stage(balances).selectExpr(
        "*", f"explode(array({sides})) AS is_first"
    )
    sources = balances_by_side.selectExpr(
        *BALANCE_KEY,
        "is_first",
        f"IF(is_first, {PARTNER}, {ACCOUNT_ID}) AS pool_id",
        "balance_amount AS own",
        f"{tolerance.allowance('balance_amount')} AS allowance",
    )
    counterparts = balances_by_side.selectExpr(
        BUDGET_ID,
        ENTITY,
        "is_first",
        f"IF(is_first, {ACCOUNT_ID}, {PARTNER}) AS pool_id",
        "balance_amount AS other",
    )

    # The prefix sums include the source entity's own balances, which form no pairs, so subtract them.
    same_entity_corrections = skew_join(
        sources, counterparts, [*_POOL_KEY, ENTITY]
    ).selectExpr(
        *sources.columns,
        "-1 AS faced",
        *(
            f"0 - {expr} AS {name}"
            for name, expr in _pair_metric_exprs("other").items()
        ),
    )
    cross_entity_metrics = (
        _with_pool_metrics(sources, counterparts)
        .unionByName(same_entity_corrections)
        .groupBy(*sources.columns)
        .agg(*(F.sum(name).alias(name) for name in ("faced", *_METRICS_FROM_BOUNDS)))
    )
    metric_exprs = (
        f"IF(is_first AND faced = 0, {expr}, {name}) AS {name}"
        for name, expr in _pair_metric_exprs("0").items()
    )
    return cross_entity_metrics.selectExpr(BUDGET_ID, ENTITY, *metric_exprs)


def _with_pool_metrics(sources: DataFrame, counterparts: DataFrame) -> DataFrame:
    """Add each source balance's counterpart count (``faced``) and its metrics against all those counterparts."""
    stack_args = ", ".join(
        f"'{bound}', {amount}, {side}"
        for bound, (amount, side) in _RANGE_BOUNDS.items()
    )
    boundaries = sources.selectExpr(
        "*", f"stack({len(_RANGE_BOUNDS)}, {stack_args}) AS (mark, amount, side)"
    )
    sorted_rows = stage_sorted_slices(
        boundaries.unionByName(
            counterparts.selectExpr("*", "other AS amount", "0 AS side"),
            allowMissingColumns=True,
        ),
        [*_POOL_KEY, asc_nulls_last("amount"), "side", ENTITY],
    )
    prefix_sums = with_preceding_sums(
        sorted_rows, _POOL_KEY, faced="int(side = 0)", offset="other"
    ).filter("side != 0")
    totals_struct = "struct(faced, own * faced + offset AS net)"
    return (
        prefix_sums.groupBy(*sources.columns)
        .agg(
            *(
                F.expr(
                    f"max({totals_struct}) FILTER (WHERE mark = '{bound}') AS {bound}"
                )
                for bound in _RANGE_BOUNDS
            )
        )
        .selectExpr(
            *sources.columns,
            "whole.faced",
            *(f"{expr} AS {name}" for name, expr in _METRICS_FROM_BOUNDS.items()),
        )
    )


def _pair_metric_exprs(counterpart_amount: str) -> dict[str, str]:
    variance = f"abs(own + {counterpart_amount})"
    return {
        "total_pairs": f"int(own != 0 OR {counterpart_amount} != 0)",
        "unreconciled_pairs": f"int({variance} > allowance)",
        "total_variance": variance,
        "unreconciled_variance": f"IF({variance} > allowance, {variance}, 0)",
    }
