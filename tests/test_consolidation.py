import random
import re

import pytest
from closebook.operators.consolidation import find_offsetting_lines, roll_up
from closebook.operators.hierarchy import build_ancestry
from closebook.plans import sizing
from closebook.schemas import CENTER_ID
from tests.comparing import get_formatted_plan, get_shuffle_partition_counts
from tests.rows import (
    account,
    budget,
    cost_center,
    budget_line,
    make_company_tables,
    values,
)

AMOUNT_COLUMNS = ["consolidated_amount", "elimination_amount", "final_amount"]


def make_intercompany_tables(amounts_by_center: dict[int, int]) -> dict:
    lines = [
        budget_line(1, 9, center_id, 1, amount)
        for center_id, amount in amounts_by_center.items()
    ]
    return make_company_tables(accounts=[account(9, partner=9)], lines=lines)


@pytest.mark.usefixtures("like_a_cluster")
def test_offsetting_lines_match_sequential_scan_across_partition_boundaries(
    make_ledger,
):
    amounts = [
        7,
        *[50, -50] * 150,
        50,
        *random.Random(5).choices([50, -50, 0, None], k=200),
    ]
    ledger = make_ledger(
        accounts=[account(9, partner=9)],
        lines=[budget_line(1, 9, 1, 1, amount) for amount in amounts],
    )
    expected, index = [], 0
    while index + 1 < len(amounts):
        if amounts[index] and amounts[index + 1] == -amounts[index]:
            expected.append((index + 1, index + 2))
            index += 1
        index += 1
    assert (
        values(
            find_offsetting_lines(ledger.lines, ledger.accounts),
            "first_line_id",
            "second_line_id",
        )
        == expected
    )


def test_rollup_shuffles_once_with_partition_count_based_on_input_size(
    make_ledger, monkeypatch
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 100)
    ledger = make_ledger(**make_company_tables())
    cells = roll_up(ledger.lines, ledger.accounts, build_ancestry(ledger.centers))
    [num_partitions] = get_shuffle_partition_counts(cells)
    assert num_partitions > 32
    assert values(cells.filter(f"{CENTER_ID} = 100"), "final_amount") == [1000, 1000]


def shuffles_ancestors(df) -> bool:
    return bool(re.search(r"\) Exchange\nInput.*ancestor_ids", get_formatted_plan(df)))


@pytest.mark.parametrize(
    ("threshold", "is_carried"), [("10m", False), ("1b", True), ("-1", True)]
)
def test_rollup_shuffles_ancestor_ids_only_if_hierarchy_cannot_be_broadcast(
    make_ledger, configure, threshold, is_carried
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    ledger = make_ledger(**make_intercompany_tables({110: 100, 120: -80, 999: 7}))
    cells = roll_up(ledger.lines, ledger.accounts, build_ancestry(ledger.centers))
    assert shuffles_ancestors(cells) == is_carried
    assert values(cells, CENTER_ID, "final_amount") == [
        (100, -60),
        (110, 100),
        (120, -80),
    ]
