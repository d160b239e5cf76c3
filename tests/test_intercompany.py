import random
import re
from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import spark_partition_id

from closebook import Refused
from closebook.jobs import reconciliation
from closebook.operators.intercompany import balances, matching, totals
from closebook.operators.intercompany.balances import Tolerance
from closebook.plans.staging import stage
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, CENTER_ID, PERIOD_ID
from tests.rows import (
    account,
    budget,
    cost_center,
    journal,
    journal_line,
    budget_line,
    new_run,
    period,
    values,
)
from tests.watching import capture_writes

GROUP_TABLES = {
    "periods": [period(6), period(7)],
    "budgets": [budget(1), budget(2), budget(3)],
    "accounts": [account(1, partner=2), account(2, partner=1)],
    "centers": [
        cost_center(1, code="US-0"),
        cost_center(2, code="US-1"),
        cost_center(3, code="U&K-1"),
    ],
    "lines": [
        *(budget_line(budget_id, 1, 2, 6, 1000) for budget_id in (1, 2, 3)),
        budget_line(1, 2, 3, 6, "-999.5"),
        budget_line(2, 2, 3, 6, -900),
    ],
    "journals": [journal(5)],
    "journal_lines": [journal_line(5, 1, 0)],
}


def test_drafts_journals_only_for_unreconciled_budgets(make_store):
    store = make_store(**GROUP_TABLES)
    reconciliation.reconcile(store, adjust=True, run=new_run())
    summary = values(
        store.table(reconciliation.SUMMARY),
        BUDGET_ID,
        "total_pairs",
        "unreconciled_pairs",
        "total_variance",
    )
    assert summary == [(1, 2, 0, 1), (2, 2, 2, 200), (3, 1, 1, 1000)]

    ledger = store.ledger
    drafts_df = ledger.journals.filter("journal_id > 5")
    assert values(
        drafts_df,
        BUDGET_ID,
        "status_code",
        "journal_type",
        PERIOD_ID,
        "total_debits",
        "total_credits",
    ) == [
        (2, "DRAFT", "ELIMINATION", 6, 200, 0),
        (3, "DRAFT", "ELIMINATION", 6, 1000, 0),
    ]
    journal_numbers = set(values(drafts_df, "journal_number"))
    assert len(journal_numbers) == 2
    assert all(
        re.fullmatch(r"ICR-20260630-\w{8}", number) for number in journal_numbers
    )
    draft_lines_df = ledger.journal_lines.join(
        drafts_df.select("journal_id", BUDGET_ID), "journal_id"
    )
    assert values(
        draft_lines_df, BUDGET_ID, "line_number", CENTER_ID, "description"
    ) == [
        (2, 1, 3, "IC Adjustment: U&K <-> US"),
        (2, 2, 1, "IC Adjustment: US <-> U&K"),
        (3, 1, 1, "IC Adjustment: US <-> UNKNOWN"),
    ]
    assert values(ledger.journal_lines, "journal_line_id") == [1, 2, 3, 4]


def test_reconcile_options(spark, make_store):
    store = make_store(**GROUP_TABLES)

    def get_pair_statuses(**kwargs):
        return values(
            reconciliation.reconcile(store, [2], **kwargs).pairs,
            "entity2_code",
            "pair_status",
        )

    assert get_pair_statuses(tolerance=Tolerance(amount=Decimal(100))) == [
        ("U&K", "RECONCILED"),
        ("US", "RECONCILED"),
    ]
    assert get_pair_statuses(tolerance=Tolerance(share=Decimal("0.1"))) == [
        ("U&K", "RECONCILED"),
        ("US", "UNRECONCILED"),
    ]
    assert get_pair_statuses(trust_line_matches=True, adjust=True) == [
        ("U&K", "PARTIAL_MATCH"),
        ("US", "PARTIAL_MATCH"),
    ]
    assert get_pair_statuses(entities=" US,, U") == [(None, "UNRECONCILED")]
    single_entity_df = spark.range(4).selectExpr(
        f"id AS {CENTER_ID}", "'ALL' AS entity_code"
    )
    assert get_pair_statuses(entities=single_entity_df) == [(None, "UNRECONCILED")] * 2
    assert store.ledger.journals.count() == 1

    outside_calendar = reconciliation.reconcile(
        store, [2], posting_date=date(2030, 1, 1), adjust=True
    )
    assert values(outside_calendar.journals, PERIOD_ID) == [6]
    with pytest.raises(Refused):
        reconciliation.reconcile(store, [4])


def test_report_is_well_formed_xml_and_splits_large_pairs(make_store, monkeypatch):
    monkeypatch.setattr(matching, "MATCHES_PER_DOCUMENT", 10)
    lines = [
        budget_line(1, 2, 3, 6, -20),
        *(budget_line(1, 1, 2, 6, amount) for amount in range(40)),
    ]
    store = make_store(**GROUP_TABLES | {"lines": lines})
    ranked_df = reconciliation.write_report(store)
    report_rows = values(ranked_df, "entity1_code", "detail_status", "match_count")
    assert report_rows == [("U&K", "MATCHED", 1), ("US", "MATCHED", 40)]

    paths = [
        path.removeprefix("file:")
        for path in store.table(reconciliation.DOCUMENTS).inputFiles()
    ]
    documents = [pair for path in paths for pair in ElementTree.parse(path).getroot()]
    assert sorted(pair.get("Entity1") for pair in documents) == [
        "U&K",
        "US",
        "US",
        "US",
        "US",
    ]
    details = [match.text for pair in documents for match in pair.iter("Match")]
    assert "Source: 20.00 | Target: -20.00 | Diff: 0.00" in details
    assert values(
        store.table(reconciliation.EXPOSURE), "entity_code", "pair_count"
    ) == [("U&K", 2), ("US", 2)]


def test_write_report_overwrites_only_selected_budgets(make_store):
    store = make_store(**GROUP_TABLES)
    runs = [new_run(), new_run()]
    for budget_ids, run in zip(([1, 2], [2]), runs, strict=True):
        reconciliation.write_report(store, budget_ids, run=run)
    headers = values(
        reconciliation.read_report_headers(store), BUDGET_ID, "reconciliation_id"
    )
    assert headers == [(1, runs[0].run_id), (2, runs[1].run_id)]
    assert values(store.table(reconciliation.DOCUMENTS), "_BudgetID", "_Rank") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


def make_self_partner_lines(spark, num_lines: int, entity_expr: str, amount_expr: str):
    """Build intercompany lines and their pairs for one budget and period, on an account that is its own partner."""
    constant_cols = [
        f"1L AS {name}" for name in (BUDGET_ID, ACCOUNT_ID, balances.PARTNER, PERIOD_ID)
    ]
    lines_df = spark.range(num_lines).selectExpr(
        "id AS line_id",
        *constant_cols,
        f"string({entity_expr}) AS {balances.ENTITY}",
        f"CAST({amount_expr} AS DECIMAL(19, 4)) AS amount",
    )
    return lines_df, stage(
        balances.pair_balances(balances.compute_entity_balances(lines_df))
    )


def test_skewed_balance_fans_out_once_and_evenly_across_tasks(spark):
    size, num_other_entities = 20_000, 30
    lines_df, pairs_df = make_self_partner_lines(
        spark,
        size + num_other_entities,
        f"least(id, {num_other_entities})",
        "1 + id % 7",
    )
    with capture_writes(spark) as written_dfs:
        matches_df = matching.find_closest_matches(lines_df, pairs_df)
    assert max(df.count() for df in written_dfs) < 2 * size
    rows_per_task = values(matches_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == (size + num_other_entities) * num_other_entities
    assert (
        max(rows_per_task)
        < 2.5 * sum(rows_per_task) / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("tolerance", [0, 1000, 10**6])
def test_grade_pairs_has_bounded_fan_out_for_any_tolerance(spark, tolerance):
    size = 30_000
    lines_df, pairs_df = make_self_partner_lines(
        spark, 2 * size, "id % 2", "IF(id % 2 = 0, 1, -1) * (id DIV 2)"
    )
    with capture_writes(spark) as written_dfs:
        graded_df = matching.grade_pairs(
            lines_df, pairs_df, Tolerance(Decimal(tolerance))
        )
    within_tolerance = sum(
        2 * (size - diff) for diff in range(1, min(tolerance, size) + 1)
    )
    counts = values(graded_df, "exact_matches", "tolerance_matches", "partial_matches")
    assert (
        counts == [(size, within_tolerance, size * size - size - within_tolerance)] * 2
    )
    # Each amount is joined to each of the two entities at most once.
    assert (
        written_dfs[-1].selectExpr("sum(stop - start)").first()[0]
        <= 2 * lines_df.count()
    )


def test_matches_large_inputs_without_cross_join(spark, make_ledger):
    size = 100_000
    lines_df = spark.range(2 * size).selectExpr(
        "id AS budget_line_item_id",
        f"1L AS {BUDGET_ID}",
        "1 + id % 2 AS gl_account_id",
        f"2 + id % 2 AS {CENTER_ID}",
        f"6L AS {PERIOD_ID}",
        "CAST(IF(id % 2 = 0, id, 1 - id) AS DECIMAL(19, 4)) AS final_amount",
    )
    ledger = make_ledger(**GROUP_TABLES).with_lines(lines_df)
    inputs = balances.get_intercompany_lines(ledger), balances.compute_ledger_pairs(
        ledger
    )
    assert (
        values(matching.grade_pairs(*inputs), "exact_matches", "partial_matches")
        == [(size, size * size - size)] * 2
    )
    assert values(
        matching.find_closest_matches(*inputs).groupBy("match_type").count()
    ) == [("EXACT", 2 * size)]


def test_matches_misposted_lines_across_periods_and_entities_without_self_matches(
    make_ledger,
):
    wrong_period = [budget_line(1, 1, 1, 6, 10), budget_line(1, 2, 3, 7, -10)]
    wrong_entity = [budget_line(1, 1, 1, 6, 70), budget_line(1, 2, 2, 6, -70)]
    self_partner = [
        budget_line(1, 3, 1, 6, 0),
        budget_line(1, 3, 3, 6, 5),
        budget_line(1, 3, 3, 7, 5),
        budget_line(2, 3, 1, 6, 0),
    ]
    accounts = [*GROUP_TABLES["accounts"], account(3, partner=3)]
    ledger = make_ledger(
        **GROUP_TABLES
        | {"accounts": accounts, "lines": [*wrong_period, *wrong_entity, *self_partner]}
    )
    matches_df = matching.find_closest_on_partner_account(
        balances.get_intercompany_lines(ledger)
    )
    match_cols = [
        f"{side}_{name}"
        for side in ("source", "target")
        for name in ("line_id", "entity_code", "period_id")
    ]
    assert values(matches_df, *match_cols, "match_type") == [
        (1, "US", 6, 2, "U&K", 7, "EXACT"),
        (2, "U&K", 7, 1, "US", 6, "EXACT"),
        (3, "US", 6, 4, "US", 6, "EXACT"),
        (4, "US", 6, 3, "US", 6, "EXACT"),
        (5, "US", 6, 6, "U&K", 6, "PARTIAL"),
        (6, "U&K", 6, 5, "US", 6, "PARTIAL"),
        (7, "U&K", 7, 5, "US", 6, "PARTIAL"),
        (8, "US", 6, None, None, None, "UNMATCHED_SOURCE"),
    ]


@pytest.mark.parametrize(
    "tolerance", [Tolerance(), Tolerance(Decimal("0.00015"), Decimal("0.5"))]
)
def test_totals_match_pairwise_aggregation(make_ledger, like_a_cluster, tolerance):
    rng = random.Random(5)
    amounts = [
        0,
        0,
        "0.0001",
        "0.0002",
        "0.01",
        "0.0101",
        500,
        999,
        "998.9999",
        1000,
        1001,
        1500,
    ]
    partners = {1: 2, 2: 1, 3: 3, 4: 1, 5: 9}
    entity_count_by_budget = {1: 30, 2: 2, 3: 1}
    ledger = make_ledger(
        budgets=[budget(budget_id) for budget_id in (*entity_count_by_budget, 4)],
        accounts=[
            account(account_id, partner=partner)
            for account_id, partner in partners.items()
        ],
        centers=[
            cost_center(center_id, code=f"E{center_id}") for center_id in range(30)
        ],
        lines=[
            budget_line(
                budget_id,
                account_id,
                center_id,
                6,
                rng.choice([1, -1]) * Decimal(rng.choice(amounts)),
            )
            for budget_id, count in entity_count_by_budget.items()
            for center_id in range(count)
            for account_id in rng.sample(sorted(partners), 4)
        ],
    )
    balances_df = balances.compute_ledger_balances(ledger)
    pairs_df = balances.compute_ledger_pairs(ledger, tolerance=tolerance)
    assert values(totals.summary(ledger.budgets, balances_df, tolerance)) == values(
        balances.summary(ledger.budgets, pairs_df)
    )

    variances = {entity: [] for entity in values(balances.get_budget_entities(ledger))}
    for pair in pairs_df.collect():
        for entity in filter(None, (pair.entity1_code, pair.entity2_code)):
            variances[pair[BUDGET_ID], entity].append(abs(pair.variance_amount))
    expected = [
        (*entity, len(diffs), sum(diffs) if diffs else None)
        for entity, diffs in variances.items()
    ]
    assert (
        values(
            totals.compute_exposure(balances.get_budget_entities(ledger), balances_df)
        )
        == expected
    )


def test_summarizes_ten_billion_pairs_without_materializing_them(spark):
    size = 100_000
    balances_df = spark.range(size).selectExpr(
        f"1L AS {BUDGET_ID}",
        f"string(id) AS {balances.ENTITY}",
        f"3L AS {ACCOUNT_ID}",
        f"3L AS {balances.PARTNER}",
        "CAST(IF(id % 2 = 0, 5, -5) AS DECIMAL(38, 4)) AS balance_amount",
    )
    same_sign_pairs = size * (size // 2 - 1)
    expected = (
        1,
        size * (size - 1),
        size * size // 2,
        same_sign_pairs,
        10 * same_sign_pairs,
        10 * same_sign_pairs,
    )
    assert values(totals.summary(spark.range(1, 2).toDF(BUDGET_ID), balances_df)) == [
        expected
    ]


def test_rejects_negative_tolerance():
    with pytest.raises(ValueError, match="negative"):
        Tolerance(amount=Decimal(-1))
