"""Test reciprocal cost allocation against a direct solution of its linear system."""

import json
import random
from fractions import Fraction

import numpy as np
import pytest

from closebook.operators.allocation import amounts, reciprocal, settlement
from closebook.operators.allocation.circulation import SCOPE_KEY, propagate_charges
from closebook.operators.allocation.factors import SOURCE, TARGET
from closebook.queries.allocation import allocate_costs_reciprocal
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, CENTER_ID, PERIOD_ID
from tests.rows import (
    account,
    cost_center,
    budget_line,
    period,
    allocation_rule,
    make_company_tables,
    values,
)
from tests.watching import capture_writes

Charges = list[tuple[int, int, str]]
AMOUNT_COLUMNS = ["received_amount", "charged_amount", "settled_amount"]


def target(center_id: int, share: str) -> str:
    return json.dumps(
        [{"CostCenterID": center_id, "AllocationPercentage": float(share)}]
    )


def run_settlement(
    make_ledger, systems: list[tuple[dict[int, int], Charges]]
) -> list[dict]:
    """Settle one system of direct amounts and charges per account. Every second rule selects its source by pattern."""
    edges = [
        (account_id, *charge)
        for account_id, (_, charges) in enumerate(systems)
        for charge in charges
    ]
    ledger = make_ledger(
        **make_company_tables(
            accounts=[account(account_id) for account_id in range(len(systems))],
            centers=[cost_center(center_id) for center_id in range(10)],
            lines=[
                budget_line(1, account_id, center_id, 1, amount)
                for account_id, (direct_amounts, _) in enumerate(systems)
                for center_id, amount in direct_amounts.items()
            ],
            rules=[
                allocation_rule(
                    rule_id,
                    source_id if rule_id % 2 else None,
                    target(target_id, share),
                )
                | {
                    "source_cost_center_pattern": f"_C{source_id}",
                    "source_account_pattern": str(account_id),
                }
                for rule_id, (account_id, source_id, target_id, share) in enumerate(
                    edges
                )
            ],
        )
    )
    rows = reciprocal.allocate_reciprocally(ledger, ledger.rules).collect()
    return [
        {row[CENTER_ID]: row for row in rows if row[ACCOUNT_ID] == account_id}
        for account_id in range(len(systems))
    ]


def solve_reference(
    direct_amounts: dict[int, int], charges: Charges
) -> dict[int, tuple]:
    weights = np.full((10, 10), Fraction(0))
    for source_id, target_id, share in charges:
        weights[source_id, target_id] += max(Fraction(share), 0)
    row_sums = weights.sum(axis=1)
    reachable = np.linalg.matrix_power(np.eye(10) + (weights > 0), 10) > 0
    is_closed = np.array(
        [
            all(row_sums[row] >= 1) and reachable[row, center_id].all()
            for center_id, row in enumerate(reachable)
        ]
    )
    shares = (weights / np.maximum(row_sums, 1)[:, None]).astype(float) * ~is_closed[
        :, None
    ]
    direct_costs = np.array(
        [direct_amounts.get(center_id, 0) for center_id in range(10)]
    )
    total_costs = np.linalg.solve(np.eye(10) - shares.T, direct_costs)
    expected_amounts = np.column_stack(
        [
            total_costs - direct_costs,
            total_costs * shares.sum(axis=1),
            total_costs * (1 - shares.sum(axis=1)),
        ]
    )
    return {
        center_id: (is_closed[center_id], expected_amounts[center_id])
        for center_id in np.flatnonzero(reachable[list(direct_amounts)].any(axis=0))
    }


def test_random_systems_match_reference_solution(make_ledger):
    rng = random.Random(4)
    shares = ["1", "1", "1", "0.5", "0.5", "0.25", "1.5", "0.999", "0", "-0.5"]
    chained_cycles = [
        (1, 2, "1"),
        (2, 1, "0.5"),
        (2, 3, "0.5"),
        (3, 4, "1"),
        (4, 3, "1"),
        (0, 1, "1"),
    ]
    systems = [
        ({0: 100, 9: 5}, chained_cycles),
        ({3: 7}, [(3, 3, "1")]),
        ({3: 7}, [(3, 3, "0.5")]),
    ]
    for _ in range(40):
        direct_amounts = {
            center_id: rng.choice([600_000, -5_000, 116])
            for center_id in rng.sample(range(5), 2)
        }
        systems.append(
            (
                direct_amounts,
                [
                    (rng.randrange(5), rng.randrange(5), rng.choice(shares))
                    for _ in range(9)
                ],
            )
        )

    for settled, (direct_amounts, charges) in zip(
        run_settlement(make_ledger, systems), systems, strict=True
    ):
        expected = solve_reference(direct_amounts, charges)
        assert settled.keys() == expected.keys()
        for center_id, (is_closed, expected_amounts) in expected.items():
            assert settled[center_id].settlement_status == (
                "CLOSED_CIRCLE" if is_closed else "SETTLED"
            )
            assert [
                settled[center_id][name] for name in AMOUNT_COLUMNS
            ] == pytest.approx(expected_amounts, rel=1e-9, abs=1e-5)
        assert sum(row.settled_amount for row in settled.values()) == pytest.approx(
            sum(direct_amounts.values()), abs=1e-4
        )


def test_single_hop_matches_dry_run_except_for_rounding(make_ledger):
    lines = [
        budget_line(1, 5000, 100, 1, 100),
        budget_line(1, 4000, 100, 1, -300),
        budget_line(1, 4000, 999, 1, 1),
        budget_line(1, 7, 100, 1, 1),
    ]
    headcount_rule = allocation_rule(
        2,
        100,
        '[{"CostCenterID": 120, "ExcludePattern": "5%"}]',
        allocation_basis="HEADCOUNT",
    )
    rules = [
        allocation_rule(1, 100, target(110, "0.33333"), source_account_pattern="5%"),
        headcount_rule,
    ]
    ledger = make_ledger(**make_company_tables(lines=lines, rules=rules))
    dry_run = values(
        amounts.allocate(ledger, ledger.rules).results,
        ACCOUNT_ID,
        TARGET,
        "double(allocated_amount)",
    )
    assert dry_run == [(4000, 120, -90), (5000, 110, 33.33)]
    settled = values(
        reciprocal.allocate_reciprocally(ledger, ledger.rules),
        ACCOUNT_ID,
        CENTER_ID,
        "round(settled_amount, 8)",
    )
    assert settled == [
        (4000, 100, -210),
        (4000, 120, -90),
        (5000, 100, 66.667),
        (5000, 110, 33.333),
    ]


def make_ring_graph(spark, num_nodes: int):
    scope_cols = [f"1L AS {name}" for name in SCOPE_KEY]
    edges_df = spark.range(num_nodes).selectExpr(
        *scope_cols, f"id AS {SOURCE}", f"(id + 1) % {num_nodes} AS {TARGET}"
    )
    return edges_df.where(f"{TARGET} = 0").selectExpr("*", "-1000D AS charge"), edges_df


def test_propagate_charges_is_independent_of_block_size(spark):
    initial_charges_df, edges_df = make_ring_graph(spark, 6)
    expected = [
        pytest.approx((source_id, -10 * 0.01**source_id / (1 - 0.01**6)), abs=1e-8)
        for source_id in range(6)
    ]
    for edges_per_block in (2, 100):
        charges_df = propagate_charges(
            initial_charges_df,
            edges_df.selectExpr("*", "0.01D AS share"),
            edges_per_block,
        )
        assert values(charges_df, SOURCE, "charge") == expected


def test_propagate_charges_solves_nearly_closed_cycle(spark):
    initial_charges_df, edges_df = make_ring_graph(spark, 50)
    charges_df = propagate_charges(
        initial_charges_df,
        edges_df.selectExpr("*", f"IF({SOURCE} = 7, 0.9999999999D, 1D) AS share"),
    )
    assert values(charges_df, "charge") == pytest.approx([-1e13] * 50, rel=1e-9)


def test_preserves_totals_on_sample_data(spark, sample_data):
    settled_pdf = allocate_costs_reciprocal(
        spark, str(sample_data / "sf0.01")
    ).toPandas()
    totals_pdf = (
        settled_pdf.astype({"direct_amount": float})
        .groupby([BUDGET_ID, ACCOUNT_ID, PERIOD_ID])
        .sum(numeric_only=True)
    )
    assert np.allclose(
        totals_pdf.settled_amount, totals_pdf.direct_amount, rtol=1e-12, atol=1e-5
    )
    assert totals_pdf.charged_amount.max() > 0
    assert set(settled_pdf.settlement_status) == {"SETTLED", "CLOSED_CIRCLE"}


def assert_matches_reference(
    settled: dict, direct_amounts: dict[int, int], charges: Charges
) -> None:
    expected = solve_reference(direct_amounts, charges)
    assert settled.keys() == expected.keys()
    for center_id, (is_closed, expected_amounts) in expected.items():
        assert (settled[center_id].settlement_status == "CLOSED_CIRCLE") == is_closed
        assert [settled[center_id][name] for name in AMOUNT_COLUMNS] == pytest.approx(
            expected_amounts, rel=1e-9, abs=1e-5
        )


def test_edges_between_cells_are_not_staged(spark, make_ledger):
    lines = [budget_line(1, 4000, 100, period_id, 10) for period_id in range(50)]
    rules = [
        allocation_rule(target_id, 100, target(target_id, "0.25"))
        for target_id in (110, 120, 130)
    ]
    ledger = make_ledger(**make_company_tables(lines=lines, rules=rules))
    with capture_writes(spark) as written_dfs:
        assert (
            values(
                reciprocal.allocate_reciprocally(ledger, ledger.rules), "settled_amount"
            )
            == [2.5] * 200
        )
    assert max(df.count() for df in written_dfs) <= len(lines)


def test_buckets_over_route_limit_give_same_result_for_all_rule_types(make_ledger):
    tables = make_company_tables(periods=[period(1), period(2)])
    rules = [
        allocation_rule(
            1,
            100,
            '[{"CostCenterID": 110}, {"CostCenterID": 120}]',
            allocation_basis="REVENUE",
        ),
        allocation_rule(2, None, target(130, "0.25"), source_account_pattern="5%"),
        allocation_rule(
            3,
            None,
            '[{"CostCenterID": 120, "ExcludePattern": "5%"}]',
            allocation_basis="HEADCOUNT",
        ),
        allocation_rule(4, 130, target(130, "1")),
    ]
    lines = [
        *tables["lines"],
        budget_line(1, 5000, 100, 2, 80),
        budget_line(1, 4000, 110, 2, 7),
    ]
    ledger = make_ledger(**tables | {"lines": lines, "rules": rules})
    columns = [
        ACCOUNT_ID,
        CENTER_ID,
        PERIOD_ID,
        "direct_amount",
        "settlement_status",
        *(f"round({name}, 6)" for name in AMOUNT_COLUMNS),
    ]
    multi_pass_rows = values(
        reciprocal.allocate_reciprocally(ledger, ledger.rules, stripe_routes=0),
        *columns,
    )
    assert (5000, 110, 2, 0, "SETTLED", 64, 16, 48) in multi_pass_rows
    assert (
        values(reciprocal.allocate_reciprocally(ledger, ledger.rules), *columns)
        == multi_pass_rows
    )


def test_falls_back_to_iteration_when_too_dense_for_elimination(
    make_ledger, monkeypatch
):
    monkeypatch.setattr(settlement, "_MOST_FILL", 1)
    dense_system = (
        {0: 100, 5: 7},
        [
            *((a, b, "0.2") for a in range(4) for b in range(4)),
            (5, 0, "1"),
            (3, 6, "0.1"),
        ],
    )
    systems = [dense_system, ({1: 9}, [(1, 2, "0.5"), (2, 1, "0.5")])]
    for settled, system in zip(
        run_settlement(make_ledger, systems), systems, strict=True
    ):
        assert_matches_reference(settled, *system)


def test_aggregates_lines_during_settlement_without_staging(
    spark, make_ledger, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr(settlement, "_BATCHES_AT_ONCE", 2)
    repeated_lines = [budget_line(1, 4000, 100, 1, "0.0001") for _ in range(40)]
    offsetting_lines = [budget_line(1, 4000, 120, 1, amount) for amount in (5, -5)]
    unknown_center_lines = [
        budget_line(1, 4000, 999, period_id, 1) for period_id in range(20)
    ]
    rules = [allocation_rule(1, None, target(110, "0.25"))]
    ledger = make_ledger(
        **make_company_tables(
            lines=[*repeated_lines, *offsetting_lines, *unknown_center_lines],
            rules=rules,
        )
    )
    with capture_writes(spark) as written_dfs:
        settled_df = reciprocal.allocate_reciprocally(ledger, ledger.rules)
    actual = values(
        settled_df, CENTER_ID, "string(direct_amount)", "round(settled_amount, 8)"
    )
    assert actual == [
        (100, "0.0040", 0.003),
        (110, "0.0000", 0.001),
        (120, "0.0000", 0),
    ]
    assert not [df for df in written_dfs if "direct_amount" in df.columns]
