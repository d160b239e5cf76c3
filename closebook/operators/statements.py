"""Per-entity financial statements, with balances rolled up the chart of accounts."""

from pyspark.sql import DataFrame

from closebook.functions.money import zero_if_null, total
from closebook.ledger import Ledger
from closebook.operators.intercompany.balances import ENTITY, map_centers_to_entities
from closebook.operators.journals import union_budget_and_posted_amounts
from closebook.plans.chains import compute_chain_paths
from closebook.plans.joins import skew_join
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, CENTER_ID, PERIOD_ID

_STATEMENT_KEY = [BUDGET_ID, ENTITY, ACCOUNT_ID, PERIOD_ID]


def build_entity_statements(ledger: Ledger) -> DataFrame:
    """Aggregate budget and posted journal amounts per entity, account and period, with year-to-date totals.

    An amount counts once for its own account and once for each ancestor, even if the hierarchy has cycles.
    Amounts with an unknown budget, account, cost center or period are excluded. Signs are preserved and no
    eliminations are applied. Cost centers are aggregated to entities before amounts are exploded to ancestors.
    """
    sum_exprs = [
        total(name).alias(name) for name in ("budget_amount", "journal_amount")
    ]
    entity_totals = (
        skew_join(
            union_budget_and_posted_amounts(ledger),
            map_centers_to_entities(ledger.centers),
            [CENTER_ID],
        )
        .groupBy(*_STATEMENT_KEY)
        .agg(*sum_exprs)
    )
    account_paths = compute_chain_paths(
        ledger.accounts.selectExpr(f"{ACCOUNT_ID} AS id", "parent_account_id AS link")
    )
    rolled_up = (
        entity_totals.join(ledger.budgets, BUDGET_ID, "left_semi")
        .join(account_paths.withColumnRenamed("id", ACCOUNT_ID), ACCOUNT_ID)
        .selectExpr(
            BUDGET_ID,
            ENTITY,
            f"explode(ids) AS {ACCOUNT_ID}",
            PERIOD_ID,
            "budget_amount",
            "journal_amount",
        )
        .groupBy(*_STATEMENT_KEY)
        .agg(*sum_exprs)
        .withColumn("adjusted_balance", zero_if_null("budget_amount + journal_amount"))
    )
    ytd_window = f"PARTITION BY {BUDGET_ID}, {ENTITY}, {ACCOUNT_ID}, fiscal_year ORDER BY fiscal_month, {PERIOD_ID}"
    ytd_amount = zero_if_null(f"sum(adjusted_balance) OVER ({ytd_window})").alias(
        "year_to_date_amount"
    )
    return rolled_up.join(ledger.periods, PERIOD_ID).select(
        *rolled_up.columns, ytd_amount
    )
