import json
import re
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from closebook import Refused
from closebook.jobs.allocation import WARNINGS, allocate_costs, allocate_in_waves
from closebook.operators.allocation import amounts, factors, targets
from closebook.operators.allocation.factors import BASIS, SOURCE, TARGET
from closebook.operators.allocation.targets import RULE
from closebook.plans import stripes
from closebook.schemas import BUDGET_ID, CENTER_ID, LINES, PERIOD_ID
from tests.comparing import get_formatted_plan
from tests.rows import (
    budget_line,
    new_run,
    allocation_rule,
    make_company_tables,
    values,
)
from tests.watching import capture_writes


def make_targets_json(shares_by_center: dict[int, float | None]) -> str:
    return json.dumps(
        [
            {"CostCenterID": target, "AllocationPercentage": share}
            for target, share in shares_by_center.items()
        ]
    )


SIXTY_FORTY_RULE = allocation_rule(
    1, 100, make_targets_json({110: 0.6, 120: 0.4}), allocation_basis="EQUAL"
)


def test_allocation_factors_by_basis_and_center_pair(spark, make_ledger):
    ledger = make_ledger(**make_company_tables())
    expected = {
        ("HEADCOUNT", 100, 110): "0.1",
        ("HEADCOUNT", 100, 130): "0.6",
        ("HEADCOUNT", 100, 999): "0",
        ("EQUAL", 100, 120): "0.3333333333",
        ("EQUAL", 130, 110): "0",
        ("REVENUE", 100, 110): "0.2",
        ("REVENUE", 110, 130): "2",
        ("EXPENSE", 100, 130): "0.55",
        ("UNKNOWN", 100, 110): "0",
    }
    pairs = spark.createDataFrame(
        list(expected), f"{BASIS} STRING, {SOURCE} BIGINT, {TARGET} BIGINT"
    )
    for per_budget, budget_id in ((True, 1), (False, 77)):
        scoped_pairs = pairs.selectExpr(
            "*", f"1L AS {PERIOD_ID}", f"{budget_id}L AS {BUDGET_ID}"
        )
        actual = factors.with_factors(
            scoped_pairs,
            ledger.centers,
            factors.compute_financial_totals(ledger, per_budget),
        )
        assert values(actual, BASIS, SOURCE, TARGET, "factor") == sorted(
            (*pair, Decimal(factor)) for pair, factor in expected.items()
        )


def test_posting_appends_lines_and_allocates_each_source_once(make_store):
    store = make_store(
        **make_company_tables(rules=[SIXTY_FORTY_RULE, allocation_rule(2, 130, "[]")])
    )
    dry_run = allocate_costs(store, [1], dry_run=True, run=new_run())
    expected = [(1, 110, 60), (1, 120, 40), (5, 110, 30), (5, 120, 20)]
    assert (
        values(dry_run.results, "source_line_id", TARGET, "allocated_amount")
        == expected
    )
    assert store.version == 0

    for _ in range(2):
        allocate_costs(store, [1], run=new_run())
        lines = store.ledger.lines
        assert values(lines, "budget_line_item_id") == list(range(1, 13))
        assert values(amounts.compute_control_totals(lines)) == [(1, 1850, 300, 6, 6)]
    posted_lines = lines.filter("budget_line_item_id > 8")
    assert (
        values(posted_lines, "allocation_source_line_id", CENTER_ID, "final_amount")
        == expected
    )
    assert set(values(posted_lines, "allocation_percentage")) == {
        Decimal("0.6"),
        Decimal("0.4"),
    }
    warning = ("Rule 2: No allocation targets resolved for rule", 2)
    assert (
        values(store.table(WARNINGS), "warning_text", "warning_count") == [warning] * 2
    )


def test_posting_shuffles_and_writes_once_with_skewed_partition(
    spark, make_store, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(stripes, "MOST_ROWS", 500)
    lines = [budget_line(1, 5000, (100, 130)[i % 2], 1, 100) for i in range(1000)]
    store = make_store(
        **make_company_tables(
            lines=[*lines, budget_line(1, 5000, 130, 2, 1)], rules=[SIXTY_FORTY_RULE]
        )
    )
    with capture_writes(spark) as writes:
        allocate_costs(store, run=new_run())
    [posted_lines] = [
        df
        for df in writes
        if {"budget_line_item_id", "allocated_amount"} & set(df.columns)
    ]
    assert (
        len(
            re.findall(
                r"\d\) Exchange\nInput .*local_currency_amount",
                get_formatted_plan(posted_lines),
            )
        )
        == 1
    )

    stored_lines = store.ledger.lines.filter(f"{PERIOD_ID} = 1")
    assert values(stored_lines.groupBy(CENTER_ID, "is_allocated").count()) == [
        (center_id, center_id != 130, 500) for center_id in (100, 110, 120, 130)
    ]
    assert (
        max(
            values(
                stored_lines.selectExpr("input_file_name() AS file")
                .groupBy("file")
                .count(),
                "count",
            )
        )
        < 700
    )
    line_ids = values(store.ledger.lines, "budget_line_item_id")
    assert len(set(line_ids)) == 2001 and store.last_id(LINES) == line_ids[-1]


def test_allocation_applies_filters_and_rejects_invalid_ids(make_store):
    store = make_store(
        **make_company_tables(
            rules=[
                SIXTY_FORTY_RULE,
                allocation_rule(2, 110, make_targets_json({120: 1}), is_active=False),
            ]
        )
    )
    assert allocate_costs(
        store, rule_ids=[1, 2], period_id=2, dry_run=True
    ).results.isEmpty()
    with pytest.raises(Refused, match="Unknown budget: 9"):
        allocate_costs(store, [9])
    with pytest.raises(Refused, match="is live"):
        allocate_costs(store, rule_ids=[2, 3])


def test_allocation_percentage_is_null_on_overflow(make_store):
    lines = [budget_line(1, 5000, 110, 1, 1), budget_line(1, 5000, 120, 1, 500)]
    expense_rule = allocation_rule(
        1, 110, make_targets_json({120: None}), allocation_basis="EXPENSE"
    )
    store = make_store(**make_company_tables(lines=lines, rules=[expense_rule]))
    allocate_costs(store)
    posted_lines = store.ledger.lines.filter("allocation_source_line_id = 1")
    assert values(posted_lines, "final_amount", "allocation_percentage") == [
        (500, None)
    ]


def test_allocation_stops_at_max_waves_and_logs_warning(make_store, caplog):
    chained_rules = [
        allocation_rule(
            n, 100, make_targets_json({110: 0.1}), depends_on_rule_id=n - 1 or None
        )
        for n in (1, 2, 3)
    ]
    no_output_rules = [
        allocation_rule(4, 999, make_targets_json({110: 1})),
        allocation_rule(5, 100, make_targets_json({110: 1}), depends_on_rule_id=4),
    ]
    store = make_store(**make_company_tables(rules=chained_rules + no_output_rules))
    report = allocate_in_waves(store, max_waves=2)
    assert values(report) == [
        (1, 1, 2, 15),
        (2, 2, 2, 15),
        (3, None, 0, 0),
        (4, 1, 0, 0),
        (5, None, 0, 0),
    ]
    assert store.ledger.lines.count() == 12
    assert "limit of 2 waves" in caplog.text


def test_parse_xml_targets_skips_invalid_documents(make_ledger):
    # Synthetic documents, most of them intentionally invalid.
    documents = [
        '<?xml version="1.0"?><AllocationTargets><!-- <Target/> --><target/><Group><Target/></Group>'
        '<Target CostCenterID="1.5" costcentercode="x" AllocationPercentage="-0.1234565" Priority="+2">'
        "<AccountFilter> R&amp;<!-- note -->&#68;<![CDATA[<]]> </AccountFilter><AccountFilter>second</AccountFilter>"
        '<Conditions><Condition Test="&quot;">1 &lt; 2</Condition></Conditions> tail</Target>'
        "<Target><ExcludePattern/><Conditions/></Target></AllocationTargets>",
        "<AllocationTargets><Target/></AllocationTargets> trailing",
        "<AllocationTargets><Target/>",
        "<Other><AllocationTargets/><Target/></Other>",
        "",
    ]
    rules = make_ledger(
        rules=[
            allocation_rule(rule_id, 1, text) for rule_id, text in enumerate(documents)
        ]
    ).rules
    first, second = values(targets.parse_xml_targets(rules))
    assert first[:-1] == (
        0,
        1,
        None,
        None,
        Decimal("-0.123457"),
        2,
        " R&D< ",
        None,
        True,
    )
    assert [
        (element.attrib, element.text) for element in ElementTree.fromstring(first[-1])
    ] == [({"Test": '"'}, "1 < 2")]
    assert second[1:-1] == (2, None, None, None, None, None, None, False)


def test_parse_json_targets_skips_invalid_documents(make_ledger):
    # Synthetic documents, most of them intentionally invalid.
    documents = [
        '[{"CostCenterID": null, "@CostCenterID": "7", "AllocationPercentage": 25e-2, "priority": 1}, 5, null]',
        '{"AllocationTargets": [{"CostCenterID": "", "@CostCenterID": 7, "CostCenterCode": " A ", "Priority": 1e99}]}',
        '[{"CostCenterID": 1}] trailing',
        '[{"CostCenterID": 1}]}',
        "[{'CostCenterID': 1}]",
        '{"allocationtargets": [{}]}',
        '{"AllocationTargets": {"CostCenterID": 1}}',
        '[{"CostCenterID": 1}],"x":1',
        '[{"CostCenterID": 1}],"x"]',
        '[{"CostCenterID": NaN}]',
        '[{"CostCenterID": 3, "note": 1, "note": 2}, "{\\"CostCenterID\\": 4}"]',
    ]
    rules = make_ledger(
        rules=[
            allocation_rule(rule_id, 1, text) for rule_id, text in enumerate(documents)
        ]
    ).rules
    assert [row[:6] for row in values(targets.parse_json_targets(rules))] == [
        (0, 1, 7, None, Decimal("0.25"), None),
        (0, 2, None, None, None, None),
        (0, 3, None, None, None, None),
        (1, 1, None, " A ", None, None),
        (10, 1, 3, None, None, None),
        (10, 2, None, None, None, None),
    ]


def test_rule_report_lists_rules_without_results(make_ledger):
    ledger = make_ledger(
        **make_company_tables(rules=[SIXTY_FORTY_RULE, allocation_rule(2, 999, "")])
    )
    report = amounts.build_rule_report(amounts.allocate(ledger, ledger.rules))
    actual = values(report, RULE, "queued_amount", "allocated_amount", "warning_text")
    assert actual == [(1, 150, 150, None), (2, 0, 0, None)]
