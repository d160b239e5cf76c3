"""Totals, period resolution, posting validation and budget adjustments for consolidation journals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closebook.functions.money import zero_if_null, total
from closebook.ledger import Ledger
from closebook.operators.calendar import with_period_of_date
from closebook.plans.joins import skew_join
from closebook.schemas import (
    ACCOUNT_ID,
    BUDGET_ID,
    CELL_KEY,
    CENTER_ID,
    JOURNAL_LINES,
    PERIOD_ID,
)

JOURNAL = "journal_id"
IS_PENDING = "status_code IN ('DRAFT', 'SUBMITTED')"

_POSTING_CHECKS = {
    "NO_BUDGET": "has_budget IS NULL",
    "NO_PERIOD": "is_closed IS NULL",
    "PERIOD_CLOSED": "is_closed",
    "NO_LINES": "line_count = 0",
    "BAD_LINES": "bad_lines > 0",
    "UNBALANCED": "total_debits != total_credits",
}


def compute_line_totals(journal_lines: DataFrame) -> DataFrame:
    """Return the line count, total debits and total credits for each journal that has lines."""
    return journal_lines.groupBy(JOURNAL).agg(
        expr("count(*) AS line_count"),
        total("debit_amount").alias("line_debits"),
        total("credit_amount").alias("line_credits"),
    )


def with_line_totals(journals: DataFrame, journal_lines: DataFrame) -> DataFrame:
    """Add line totals to each journal header, with flags for balanced lines and stale header totals."""
    return (
        journals.join(compute_line_totals(journal_lines), JOURNAL, "left")
        .fillna(0, ["line_count", "line_debits", "line_credits"])
        .selectExpr(
            "*",
            "line_debits = line_credits AS is_balanced",
            "total_debits != line_debits OR total_credits != line_credits AS was_stale",
        )
    )


def summarize_journals(journals: DataFrame, journal_lines: DataFrame) -> DataFrame:
    """Return ``has_header``, the line count and the net amount for every journal id in either table."""
    return (
        journals.selectExpr(JOURNAL, "true AS has_header")
        .join(compute_line_totals(journal_lines), JOURNAL, "full")
        .select(
            JOURNAL,
            expr("has_header IS NOT NULL AS has_header"),
            expr("ifnull(line_count, 0) AS line_count"),
            zero_if_null("line_debits - line_credits").alias("net_amount"),
        )
    )


def resolve_posting_periods(journals: DataFrame, periods: DataFrame) -> DataFrame:
    """Look up the period of each journal's posting date and flag journals booked to a different period."""
    return with_period_of_date(journals, "posting_date", periods).selectExpr(
        JOURNAL,
        "dated_period_id",
        "used_fallback",
        "dated_period_id IS DISTINCT FROM fiscal_period_id AS is_misdated",
    )


def validate_for_posting(approved_journals: DataFrame, ledger: Ledger) -> DataFrame:
    """Return each journal's line statistics and ``outcome``: the first failed posting check, or POSTED.

    A line is invalid if its account or cost center is unknown, its account is not postable, it has a negative
    amount, or it has both a debit and a credit.
    """
    lines = skew_join(
        ledger.journal_lines, approved_journals.select(JOURNAL), [JOURNAL], "left_semi"
    )
    accounts = ledger.accounts.selectExpr(
        ACCOUNT_ID, "is_postable IS NOT FALSE AS may_post"
    )
    lines = skew_join(lines, accounts, [ACCOUNT_ID], "left")
    lines = skew_join(
        lines,
        ledger.centers.selectExpr(CENTER_ID, "true AS has_center"),
        [CENTER_ID],
        "left",
    )
    is_valid = f"may_post AND has_center AND {JOURNAL_LINES.checks['DEBIT_CREDIT']}"
    line_stats = lines.groupBy(JOURNAL).agg(
        expr("count(*) AS line_count"),
        expr(f"count_if(({is_valid}) IS NOT TRUE) AS bad_lines"),
        total("debit_amount").alias("total_debits"),
        total("credit_amount").alias("total_credits"),
    )
    headers = approved_journals.select(JOURNAL, BUDGET_ID, PERIOD_ID)
    headers = skew_join(
        headers,
        ledger.budgets.selectExpr(BUDGET_ID, "true AS has_budget"),
        [BUDGET_ID],
        "left",
    )
    headers = skew_join(
        headers,
        ledger.periods.selectExpr(PERIOD_ID, "is_closed IS TRUE AS is_closed"),
        [PERIOD_ID],
        "left",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in _POSTING_CHECKS.items()
    )
    return (
        headers.join(line_stats, JOURNAL, "left")
        .fillna(0, line_stats.columns[1:])
        .selectExpr(
            JOURNAL,
            PERIOD_ID,
            f"CASE {when_clauses} ELSE 'POSTED' END AS outcome",
            *line_stats.columns[1:],
        )
    )


def find_due_reversals(journals: DataFrame, periods: DataFrame) -> DataFrame:
    """Return posted auto-reversing journals that are not yet reversed, with their ``reversal_date`` and ``outcome``.

    The outcome is NO_PERIOD if the reversal period is null or unknown, PERIOD_CLOSED if it is closed, else REVERSED.
    """
    reversed_ids = (
        journals.selectExpr(f"reversed_from_journal_id AS {JOURNAL}")
        .dropna()
        .distinct()
    )
    candidates = journals.filter(
        "status_code = 'POSTED' AND is_auto_reverse AND NOT is_reversed"
    ).drop("attachment_data")
    reversal_periods = periods.selectExpr(
        f"{PERIOD_ID} AS reversal_period_id",
        "period_start_date AS reversal_date",
        "is_closed",
    )
    return skew_join(
        candidates.join(reversed_ids, JOURNAL, "left_anti"),
        reversal_periods,
        ["reversal_period_id"],
        "left",
    ).selectExpr(
        "* EXCEPT (is_closed)",
        "CASE WHEN reversal_date IS NULL THEN 'NO_PERIOD' WHEN is_closed THEN 'PERIOD_CLOSED' ELSE 'REVERSED' END"
        " AS outcome",
    )


def union_budget_and_posted_amounts(ledger: Ledger) -> DataFrame:
    """Union budget lines (``budget_amount``) and posted journal lines (``journal_amount``), each with its cell key."""
    posted_journals = ledger.journals.filter("status_code = 'POSTED'").select(
        JOURNAL, BUDGET_ID, PERIOD_ID
    )
    journal_amounts = ledger.journal_lines.selectExpr(
        JOURNAL, ACCOUNT_ID, CENTER_ID, "debit_amount - credit_amount AS journal_amount"
    )
    budget_amounts = ledger.lines.selectExpr(*CELL_KEY, "final_amount AS budget_amount")
    return budget_amounts.unionByName(
        skew_join(journal_amounts, posted_journals, [JOURNAL]).drop(JOURNAL),
        allowMissingColumns=True,
    )


def compute_adjusted_balances(ledger: Ledger) -> DataFrame:
    """Compute each cell's adjusted balance as its budget amount plus its posted journal amounts."""
    return (
        union_budget_and_posted_amounts(ledger)
        .groupBy(*CELL_KEY)
        .agg(*(total(name).alias(name) for name in ("budget_amount", "journal_amount")))
        .withColumn("adjusted_balance", zero_if_null("budget_amount + journal_amount"))
    )
