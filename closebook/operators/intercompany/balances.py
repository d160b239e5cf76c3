"""Compute intercompany balances per entity, pair them with their counterparts and draft adjustments."""

from collections.abc import Collection
from dataclasses import dataclass
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, when

from closebook.functions.money import (
    AMOUNT_DECIMALS,
    SMALLEST_AMOUNT,
    zero_if_null,
    safe_divide,
    total,
)
from closebook.functions.text import extract_entity_code
from closebook.ledger import Ledger
from closebook.plans.joins import salt_join_inputs, skew_join
from closebook.plans.ordering import number_rows_within_group
from closebook.plans.staging import stage
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, CENTER_ID, PERIOD_ID

ENTITY = "entity_code"
PARTNER = "partner_account_id"
BALANCE_KEY = [BUDGET_ID, ENTITY, ACCOUNT_ID]
PAIR_KEY = [BUDGET_ID, "entity1_code", "entity2_code", ACCOUNT_ID]


@dataclass(frozen=True)
class Tolerance:
    """Accepts a variance within an absolute ``amount`` or a relative ``share`` of the entity's own balance."""

    amount: Decimal = Decimal("0.01")
    share: Decimal = Decimal("0.001")

    def __post_init__(self) -> None:
        if self.amount < 0 or self.share < 0:
            raise ValueError("A tolerance cannot be negative")

    @property
    def greatest_difference(self) -> Decimal:
        """``amount`` truncated to the scale of monetary columns. Spark would otherwise round it in comparisons."""
        return self.amount.quantize(SMALLEST_AMOUNT, ROUND_FLOOR)

    def allowance(self, balance: str) -> str:
        """Return a SQL expression for the maximum variance allowed on ``balance``."""
        relative_limit = f"floor(CAST(abs({balance}) AS DECIMAL(28, 4)) * {self.share:f}BD, {AMOUNT_DECIMALS})"
        return f"greatest({self.greatest_difference:f}BD, {relative_limit})"


def map_centers_to_entities(
    centers: DataFrame, entity_codes: Collection[str] | None = None
) -> DataFrame:
    """Map each center to the entity extracted from its code, optionally filtered to ``entity_codes``.

    Any DataFrame of ``cost_center_id`` and ``entity_code`` can be used in place of this mapping.
    """
    entities = centers.select(
        CENTER_ID, extract_entity_code("cost_center_code").alias(ENTITY)
    )
    return (
        entities
        if entity_codes is None
        else entities.filter(col(ENTITY).isin(list(entity_codes)))
    )


def with_entity_and_partner(
    df: DataFrame, ledger: Ledger, entities: DataFrame | None = None
) -> DataFrame:
    """Add entity and partner account, keeping only intercompany rows with a partner and a known budget and center."""
    ic_accounts = ledger.accounts.filter(
        "intercompany_flag AND consolidation_account_id IS NOT NULL"
    )
    df = skew_join(
        df,
        ic_accounts.selectExpr(ACCOUNT_ID, f"consolidation_account_id AS {PARTNER}"),
        [ACCOUNT_ID],
    )
    df = skew_join(df, ledger.budgets.select(BUDGET_ID), [BUDGET_ID], "left_semi")
    return skew_join(
        df,
        map_centers_to_entities(ledger.centers) if entities is None else entities,
        [CENTER_ID],
    )


def get_intercompany_lines(
    ledger: Ledger, entities: DataFrame | None = None
) -> DataFrame:
    """Return the lines on intercompany accounts that have a partner account, with their entity."""
    return with_entity_and_partner(ledger.lines, ledger, entities).selectExpr(
        "budget_line_item_id AS line_id",
        *BALANCE_KEY,
        PARTNER,
        PERIOD_ID,
        "ifnull(final_amount, 0) AS amount",
    )


def compute_entity_balances(lines: DataFrame) -> DataFrame:
    """Sum the output of ``get_intercompany_lines`` per budget, entity and account, across all periods."""
    return lines.groupBy(*BALANCE_KEY, PARTNER).agg(
        total("amount").alias("balance_amount"), expr("count(*) AS line_count")
    )


def pair_balances(balances: DataFrame, tolerance: Tolerance = Tolerance()) -> DataFrame:
    """Join each balance to every other entity's balance on its partner account.

    A balance with no counterpart is kept with a null ``entity2_code``. Mutual partners appear in both
    directions, and pairs where both balances are zero are dropped.
    """
    sources, counterparts = salt_join_inputs(balances, ENTITY, balances)
    sources = sources.selectExpr(
        "*", f"{ENTITY} AS entity1_code", "balance_amount AS own"
    )
    counterparts = counterparts.selectExpr(
        f"struct({BUDGET_ID}, {ACCOUNT_ID} AS {PARTNER}, stripe) AS mirrored",
        f"{ENTITY} AS entity2_code",
        "balance_amount AS other",
    )
    join_condition = f"struct({BUDGET_ID}, {PARTNER}, stripe) = mirrored AND entity1_code != entity2_code"
    exceeds_tolerance = expr(f"abs(variance_amount) > {tolerance.allowance('own')}")
    return (
        sources.join(counterparts, expr(join_condition), "left")
        .filter("own != 0 OR other != 0")
        .withColumn("variance_amount", zero_if_null("own + ifnull(other, 0)"))
        .select(
            *PAIR_KEY,
            PARTNER,
            expr("own AS entity1_amount"),
            zero_if_null("0 - other").alias("entity2_amount"),
            "variance_amount",
            safe_divide("variance_amount", "abs(own)").alias("variance_ratio"),
            when(exceeds_tolerance, "UNRECONCILED")
            .otherwise("RECONCILED")
            .alias("pair_status"),
        )
    )


def compute_ledger_balances(
    ledger: Ledger, entities: DataFrame | None = None
) -> DataFrame:
    """Run ``compute_entity_balances`` for all budgets in a ledger."""
    return compute_entity_balances(get_intercompany_lines(ledger, entities))


def compute_ledger_pairs(
    ledger: Ledger,
    entities: DataFrame | None = None,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Run ``pair_balances`` for all budgets in a ledger, scanning the lines only once."""
    return pair_balances(stage(compute_ledger_balances(ledger, entities)), tolerance)


def summary(budgets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count pairs by status and sum their variances per budget. ``totals.summary`` does this without building pairs."""
    is_unreconciled = "pair_status = 'UNRECONCILED'"
    metrics = pairs.groupBy(BUDGET_ID).agg(
        expr("count(*) AS total_pairs"),
        expr("count_if(pair_status = 'RECONCILED') AS reconciled_pairs"),
        expr(f"count_if({is_unreconciled}) AS unreconciled_pairs"),
        total("abs(variance_amount)").alias("total_variance"),
        total(f"IF({is_unreconciled}, abs(variance_amount), NULL)").alias(
            "unreconciled_variance"
        ),
    )
    return (
        budgets.select(BUDGET_ID)
        .join(metrics, BUDGET_ID, "left")
        .fillna(0, metrics.columns[1:])
    )


def get_budget_entities(ledger: Ledger, entities: DataFrame | None = None) -> DataFrame:
    """For each budget, return the entities that have at least one line in it."""
    budget_centers = skew_join(
        ledger.lines.select(BUDGET_ID, CENTER_ID).distinct(),
        ledger.budgets.select(BUDGET_ID),
        [BUDGET_ID],
    )
    joined = skew_join(
        budget_centers,
        map_centers_to_entities(ledger.centers) if entities is None else entities,
        [CENTER_ID],
    )
    return joined.select(BUDGET_ID, ENTITY).distinct()


def build_adjustment_lines(pairs: DataFrame, entities: DataFrame) -> DataFrame:
    """Build one journal line per unreconciled pair, booked to the first entity's lowest center id.

    A positive variance is a debit and a negative one a credit. No balancing line is added: the draft
    is for an accountant to complete.
    """
    booking_centers = entities.groupBy(col(ENTITY).alias("entity1_code")).agg(
        expr(f"min({CENTER_ID}) AS {CENTER_ID}")
    )
    order_by = ["entity1_code", asc_nulls_last("entity2_code"), ACCOUNT_ID]
    numbered = number_rows_within_group(
        pairs.filter("pair_status = 'UNRECONCILED'"),
        "line_number",
        [BUDGET_ID],
        order_by,
    )
    return skew_join(numbered, booking_centers, ["entity1_code"]).select(
        BUDGET_ID,
        "line_number",
        ACCOUNT_ID,
        CENTER_ID,
        zero_if_null("greatest(variance_amount, 0)").alias("debit_amount"),
        zero_if_null("greatest(0 - variance_amount, 0)").alias("credit_amount"),
        expr(
            "concat('IC Adjustment: ', entity1_code, ' <-> ', ifnull(entity2_code, 'UNKNOWN')) AS description"
        ),
        expr("entity2_code AS partner_entity_code"),
        PARTNER,
    )
