from datetime import date, datetime
from decimal import Decimal

from closebook.jobs import upkeep
from closebook.operators import hierarchy, history
from closebook.schemas import CENTER_ID, CENTER_CHANGES
from closebook.sources.tables import read_table
from tests.rows import TODAY, cost_center, change, budget_line, period, values

COST_CENTERS = [
    cost_center(1, None, "Company"),
    cost_center(2, 1, "Finance"),
    cost_center(3, 1, "HR"),
    cost_center(4, 2, "Payroll"),
    cost_center(5, 3, "Recruiting"),
]
JANUARY, FEBRUARY, MARCH = (datetime(2026, month, 1) for month in (1, 2, 3))


def test_levels_paths_and_leaves(make_ledger):
    centers = make_ledger(centers=COST_CENTERS).centers
    assert values(
        hierarchy.build_rooted_tree(centers),
        CENTER_ID,
        "hierarchy_level",
        "hierarchy_path",
        "is_leaf",
    ) == [
        (1, 0, "Company", False),
        (2, 1, "Company > Finance", False),
        (3, 1, "Company > HR", False),
        (4, 2, "Company > Finance > Payroll", True),
        (5, 2, "Company > HR > Recruiting", True),
    ]
    assert hierarchy.build_transitive_closure(centers).count() == 11


def test_ancestor_paths_with_and_without_length_limit(spark, make_ledger):
    centers = make_ledger(
        centers=[*COST_CENTERS, cost_center(6, 7), cost_center(7, 6)]
    ).centers
    center_ids = spark.createDataFrame([(4,), (6,), (999,)], f"{CENTER_ID} BIGINT")
    assert values(
        hierarchy.build_ancestor_paths(centers, center_ids, max_names=5, delimiter="/")
    ) == [
        (4, "Company/Finance/Payroll", 3),
        (6, "C6/C7/C6/C7/C6", 5),
        (999, None, 0),
    ]
    assert values(
        hierarchy.build_ancestor_paths(centers, center_ids, max_names=None),
        "name_count",
    ) == [0, 2, 3]


def test_build_active_tree_options(make_ledger):
    centers = make_ledger(
        centers=[
            cost_center(1, is_active=False, weight="0.5"),
            cost_center(2, 1, weight="0.5"),
            cost_center(3, 2, is_active=False),
            cost_center(4, 3),
            cost_center(5, 2, effective_to_date=date(2025, 12, 31)),
        ]
    ).centers

    def get_reachable_ids(as_of=TODAY, **kwargs):
        return values(hierarchy.build_active_tree(centers, as_of, **kwargs), CENTER_ID)

    assert values(
        hierarchy.build_active_tree(centers, TODAY),
        "sort_path",
        "cumulative_weight",
        "child_count",
        "is_leaf",
    ) == [
        ("0000000001", Decimal("0.5"), 1, False),
        ("0000000001/0000000002", Decimal("0.25"), 0, False),
    ]
    assert get_reachable_ids(date(2025, 12, 31)) == [1, 2, 5]
    assert get_reachable_ids(root_id=2, include_inactive=True) == [2, 3, 4]
    assert get_reachable_ids(include_inactive=True, max_depth=2) == [1, 2, 3]
    assert get_reachable_ids(root_id=1) == []


def test_find_unrooted_centers_reports_origin_of_orphans_and_cycles(make_ledger):
    ledger = make_ledger(
        centers=[
            cost_center(1),
            cost_center(2, 99),
            cost_center(3, 2),
            cost_center(4, 6),
            cost_center(5, 6),
            cost_center(6, 5),
        ],
        lines=[budget_line(1, 1, 3, 1, 10), budget_line(2, 1, 3, 1, None)],
    )
    assert values(hierarchy.find_unrooted_centers(ledger.centers, ledger.lines)) == [
        (2, "LOST_PARENT", 2, 0, 0),
        (3, "LOST_PARENT", 2, 2, 10),
        (4, "BELOW_LOOP", 5, 0, 0),
        (5, "ON_LOOP", 5, 0, 0),
        (6, "ON_LOOP", 5, 0, 0),
    ]


def test_version_intervals_are_half_open_in_any_session_time_zone(
    spark, make_folder, make_ledger, configure
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    events = [("I", JANUARY), ("U", JANUARY), ("D", FEBRUARY), ("I", MARCH)]
    change_feed = [
        change(change_id, 7, *event) for change_id, event in enumerate(events, start=1)
    ]
    changes = read_table(spark, make_folder(changes=change_feed * 2), CENTER_CHANGES)
    versions = history.get_versions(history.build_timeline(changes))
    assert values(versions, "change_id", "valid_from", "valid_to") == [
        (2, JANUARY, FEBRUARY),
        (4, MARCH, None),
    ]

    for as_of, expected_names in {JANUARY: ["v2"], FEBRUARY: [], MARCH: ["v4"]}.items():
        assert (
            values(history.get_versions_as_of(versions, as_of), "cost_center_name")
            == expected_names
        )
        assert (
            values(history.get_centers_as_of(changes, as_of), "cost_center_name")
            == expected_names
        )
    periods = make_ledger(
        periods=[
            period(closed_at.month, closed_date_time=closed_at)
            for closed_at in (JANUARY, FEBRUARY, MARCH)
        ]
    ).periods
    assert values(
        history.get_snapshots_at_close(versions, periods), "fiscal_period_id"
    ) == [1, 3]


def test_change_feed_merge_preserves_other_columns_and_is_idempotent(
    spark, make_folder, make_store
):
    store = make_store(
        centers=[
            cost_center(1, department_code="FIN"),
            cost_center(2, 1),
            cost_center(3, 2, modified_date_time=MARCH),
        ],
    )
    change_feed = [
        change(center_id, center_id, operation, FEBRUARY)
        for center_id, operation in enumerate("UDUI", start=1)
    ]
    changes = read_table(spark, make_folder(changes=change_feed), CENTER_CHANGES)
    for _ in range(2):
        actions = upkeep.merge_center_changes(store, changes)
        stored_centers = values(
            store.ledger.centers, CENTER_ID, "cost_center_name", "department_code"
        )
        assert stored_centers == [(1, "v1", "FIN"), (3, "C3", None), (4, "v4", None)]
        archived_centers = values(
            store.table(upkeep.DISPLACED_CENTERS),
            "cost_center_name",
            "displaced_by",
            "valid_to",
        )
        assert archived_centers == [
            ("C1", "REPLACED", FEBRUARY),
            ("C2", "REMOVED", FEBRUARY),
        ]
    assert values(actions, "merge_action") == ["KEPT"] * 3


def test_cumulative_weight_overflow_propagates_null_to_descendants(make_ledger):
    ledger = make_ledger(
        centers=[
            cost_center(1, weight=99999),
            cost_center(2, 1, weight=99999),
            cost_center(3, 2, weight="0.0001"),
        ]
    )
    weights = values(
        hierarchy.build_active_tree(ledger.centers, TODAY),
        CENTER_ID,
        "cumulative_weight",
    )
    assert weights == [(1, 99999), (2, None), (3, None)]
