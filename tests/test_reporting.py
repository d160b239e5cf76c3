import random
from datetime import datetime
from decimal import Decimal

import pytest

from closebook.jobs import upkeep
from closebook.operators import reporting
from closebook.plans.partitions import PartitionSet
from closebook.schemas import (
    ACCOUNT_ID,
    BUDGET_ID,
    BUDGETS,
    CENTER_ID,
    LINES,
    PERIOD_ID,
)
from closebook.sources.store import Append, Overwrite, ReplacePartitions
from tests.rows import (
    account,
    budget,
    budget_line,
    new_run,
    make_company_tables,
    values,
)


def test_variance_between_two_budgets(make_ledger):
    amounts_by_account = {
        1: (100, 130),
        2: (100, None),
        3: (None, 40),
        4: (-100, -50),
        5: (100, 100),
    }
    lines = [
        budget_line(budget_id, account_id, 100, 1, amount)
        for account_id, amounts in amounts_by_account.items()
        for budget_id, amount in enumerate(amounts, start=1)
        if amount is not None
    ]
    accounts = [
        account(account_id, "R" if account_id == 1 else "X")
        for account_id in amounts_by_account
    ]
    ledger = make_ledger(**make_company_tables(accounts=accounts, lines=lines))

    variance_df = reporting.compute_variance_between(
        ledger, 1, 2, threshold_percent=Decimal(60)
    )
    columns = [
        ACCOUNT_ID,
        "variance_amount",
        "variance_percentage",
        "variance_status",
        "exceeds_threshold",
    ]
    assert values(variance_df, *columns) == [
        (1, 30, 30, "FAVORABLE", 0),
        (2, -100, -100, "UNFAVORABLE", 1),
        (3, 40, None, "FAVORABLE", 0),
        (4, 50, -50, "FAVORABLE", 0),
        (5, 0, 0, "ON_TARGET", 0),
    ]
    assert (
        reporting.compute_variance_between(
            ledger, 1, 2, account_type="R", cost_center_id=100, fiscal_year=2026
        ).count()
        == 1
    )
    assert (
        reporting.compute_variance_between(ledger, 1, 2, fiscal_year=2025).count() == 0
    )


def test_refresh_summary_picks_up_commits_regardless_of_line_timestamps(
    spark, make_store
):
    lines = [
        budget_line(1, 4000, 100, 1, 1),
        budget_line(2, 4000, 100, 1, 2, last_modified_date_time=datetime(2030, 1, 1)),
    ]
    store = make_store(
        **make_company_tables(budgets=[budget(1), budget(2)], lines=lines)
    )
    upkeep.refresh_summary(store)
    store.commit(Append(LINES.name, store.ledger.lines.filter(f"{BUDGET_ID} = 1")))
    assert values(upkeep.refresh_summary(store), BUDGET_ID, "total_final_amount") == [
        (1, 2),
        (2, 2),
    ]
    store.commit(
        ReplacePartitions(
            LINES.name,
            store.ledger.lines.limit(0),
            PartitionSet((BUDGET_ID,), frozenset({(2,)})),
        )
    )
    assert values(upkeep.refresh_summary(store).drop("run_id")) == values(
        reporting.build_budget_summary(store.ledger)
    )
    assert values(store.table(upkeep.BUDGET_SUMMARY), BUDGET_ID) == [1]


def test_refresh_summary_rewrites_only_changed_and_deleted_budgets(make_store):
    cutoff = datetime(2026, 6, 1)
    lines = [budget_line(budget_id, 4000, 100, 1, 1) for budget_id in (1, 2, 3)]
    lines.append(budget_line(2, 4000, 100, 1, 5, last_modified_date_time=cutoff))
    store = make_store(
        **make_company_tables(budgets=[budget(1), budget(2), budget(3)], lines=lines)
    )
    first_run, second_run = new_run(), new_run()

    upkeep.refresh_summary(store, cutoff=cutoff, run=first_run)
    store.commit(
        Overwrite(BUDGETS.name, store.ledger.budgets.filter(f"{BUDGET_ID} != 3"))
    )
    for run in (second_run, new_run()):
        summary = values(
            upkeep.refresh_summary(store, run=run),
            BUDGET_ID,
            "total_final_amount",
            "run_id",
        )
        assert summary == [(1, 1, first_run.run_id), (2, 6, second_run.run_id)]


def test_percentile_estimates_are_input_values_within_rank_tolerance(make_ledger):
    rng = random.Random(2)
    amounts_by_account = {
        1: [Decimal(rng.randint(-(10**9), 10**9)) / 10**4 for _ in range(20_000)],
        2: [
            Decimal("999999999999999.9999"),
            Decimal("-123456789012345.6789"),
            Decimal("123456789012.3457"),
        ],
        3: [Decimal(7)] * 50,
    }
    lines = [
        budget_line(1, account_id, 1, 1, amount)
        for account_id, amounts in amounts_by_account.items()
        for amount in [*amounts, None]
    ]
    percentiles = values(
        reporting.estimate_amount_percentiles(
            make_ledger(lines=lines).lines.repartition(6)
        )
    )
    assert len(percentiles) == len(amounts_by_account)
    for _, account_id, count, *estimates in percentiles:
        amounts = amounts_by_account[account_id]
        assert count == len(amounts)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.01) * count - 1
            )


def test_coverage_estimate_is_within_five_percent_and_ignores_duplicates(spark):
    lines_df = spark.range(200_000).selectExpr(
        f"IF(id < 10, 2L, 1L) AS {BUDGET_ID}",
        f"id % 3 AS {PERIOD_ID}",
        f"id % 2 AS {ACCOUNT_ID}",
        f"id DIV 4 AS {CENTER_ID}",
    )
    lines_df.createOrReplaceTempView("covered")
    exact_df = spark.sql(
        f"SELECT {BUDGET_ID}, {PERIOD_ID}, count(*), count(DISTINCT {CENTER_ID}), count(DISTINCT {ACCOUNT_ID}, {CENTER_ID})"
        f" FROM covered GROUP BY {BUDGET_ID}, ROLLUP({PERIOD_ID})"
    )
    estimates = values(reporting.estimate_planning_coverage(lines_df))
    for estimate, expected in zip(estimates, values(exact_df), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
    estimates_with_duplicates = values(
        reporting.estimate_planning_coverage(
            lines_df.union(lines_df).orderBy(ACCOUNT_ID).coalesce(1)
        )
    )
    assert [row[3:] for row in estimates_with_duplicates] == [
        row[3:] for row in estimates
    ]
