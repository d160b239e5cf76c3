"""Tests that the SQL functions return the same results as the Python operators."""

import re
from datetime import date
from decimal import Decimal

import pytest

from closebook import Ledger, sql_functions
from closebook.operators import hierarchy, reporting
from closebook.plans import sizing
from closebook.queries.reporting import sql_compare_budgets
from closebook.views import register_views
from tests.comparing import get_formatted_plan, get_shuffle_partition_counts
from tests.rows import (
    TODAY,
    budget,
    cost_center,
    budget_line,
    make_company_tables,
    values,
)
from tests.watching import count_jobs


def test_compare_budgets_matches_operator_and_pushes_down_filters(spark, make_ledger):
    company = make_company_tables()
    lines = [
        *company["lines"],
        budget_line(2, 4000, 100, 1, 130),
        budget_line(2, 5000, 110, 1, 1),
    ]
    ledger = make_ledger(**company | {"lines": lines})
    sql_functions.register_compare_budgets(ledger)
    assert values(spark.sql("SELECT * FROM compare_budgets(1, 2)")) == values(
        reporting.compute_variance_between(ledger, 1, 2)
    )
    filtered_df = spark.sql(
        "SELECT * FROM compare_budgets(1, 2, at_center => 100, of_type => 'R', threshold => 29.9)"
    )
    assert values(filtered_df, "variance_amount", "exceeds_threshold") == [(30, 1)]
    pushed_budget_ids = re.findall(
        r"EqualTo\(budget_header_id,(\d)\).*EqualTo\(cost_center_id,100\)",
        get_formatted_plan(filtered_df),
    )
    assert set(pushed_budget_ids) == {"1", "2"}
    assert spark.sql("SELECT * FROM compare_budgets(1, 2, 2025)").isEmpty()


@pytest.mark.parametrize("count", [2, 30])
def test_lateral_compare_budgets_scans_lines_twice_and_uses_equi_joins(
    spark, make_ledger, like_a_cluster, count
):
    budgets = [budget(budget_id, base=budget_id // 2) for budget_id in range(count)]
    lines = [
        budget_line(budget_id, 4000, (100, 110)[budget_id % 3 == 0], 1, budget_id)
        for budget_id in range(count)
    ]
    ledger = make_ledger(**make_company_tables(budgets=budgets, lines=lines))
    sql_functions.register_compare_budgets(ledger)
    function_call = (
        "compare_budgets(b.base_budget_header_id, b.budget_header_id, b.fiscal_year)"
    )
    variance_df = spark.sql(
        f"SELECT v.* FROM {{budgets}} b, LATERAL {function_call} v",
        budgets=ledger.budgets,
    )
    plan = get_formatted_plan(variance_df)
    assert (
        not re.search("NestedLoop|Cartesian", plan)
        and len(re.findall("ReadSchema.*final_amount", plan)) == 2
    )
    assert values(variance_df) == values(reporting.compute_variance(ledger))


def test_registration_triggers_no_spark_jobs(spark, make_ledger):
    ledger = make_ledger(**make_company_tables())
    assert (
        count_jobs(spark, lambda: sql_functions.register_functions(ledger, TODAY)) == 0
    )
    assert count_jobs(spark, lambda: register_views(ledger, TODAY)) == 0


def test_expand_branch_job_count_depends_on_depth_not_chain_length(
    spark, make_ledger, configure
):
    configure({"spark.sql.cteRecursionLevelLimit": "2"})

    def count_traversal_jobs(chain_length: int, depth: int) -> int:
        sql_functions.register_expand_branch(
            make_ledger(centers=[cost_center(n, n - 1) for n in range(chain_length)]),
            TODAY,
        )
        branch_rows = []
        job_count = count_jobs(
            spark,
            lambda: branch_rows.extend(
                spark.sql(f"FROM expand_branch(7, {depth})").collect()
            ),
        )
        assert sorted(row.cost_center_id for row in branch_rows) == list(
            range(7, 8 + depth)
        )
        return job_count

    assert (
        count_traversal_jobs(500, 2)
        < count_traversal_jobs(500, 10)
        == count_traversal_jobs(2000, 10)
    )


def test_hierarchy_views_and_functions_match_operators(spark, data_dirs):
    ledger = Ledger.from_parquet(spark, data_dirs["hostile"])
    register_views(ledger, TODAY)
    sql_functions.register_functions(ledger, TODAY)
    expected_tree = values(hierarchy.build_active_tree(ledger.centers, TODAY))
    assert values(spark.table("cost_center_live_tree")) == expected_tree
    assert (
        values(spark.sql("SELECT * EXCEPT (root_cost_center_id) FROM expand_branch()"))
        == expected_tree
    )
    assert values(spark.table("cost_center_closure")) == values(
        hierarchy.build_transitive_closure(ledger.centers)
    )
    self_joined_df = spark.sql(
        "SELECT * FROM cost_center_hierarchy SEMI JOIN cost_center_hierarchy b USING (cost_center_id)"
    )
    assert values(self_joined_df) == values(hierarchy.build_rooted_tree(ledger.centers))
    expected_paths = values(
        hierarchy.build_ancestor_paths(
            ledger.centers, ledger.centers, delimiter="\\'"
        ).drop("name_count")
    )
    assert (
        values(
            ledger.centers, "cost_center_id", r"hierarchy_path(cost_center_id, '\\\'')"
        )
        == expected_paths
    )


def test_hierarchy_path_handles_known_null_and_unknown_centers(spark, make_ledger):
    sql_functions.register_hierarchy_path(make_ledger(**make_company_tables()))
    assert spark.sql("SELECT hierarchy_path(110)").first()[0] == "Corporate > Finance"
    paths_df = spark.sql(
        "SELECT hierarchy_path(id, mark) FROM VALUES (120, ''), (NULL, '/'), (999, '/') asked (id, mark)"
    )
    assert values(paths_df) == [(None,), (None,), ("CorporateHR",)]


def test_hierarchy_path_uses_skew_join_for_hot_key(spark, make_ledger, configure):
    size_config_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            **{f"spark.sql.adaptive.{key}": "10k" for key in size_config_keys},
        }
    )
    sql_functions.register_hierarchy_path(make_ledger(**make_company_tables()))
    path_count_df = spark.range(50_000).selectExpr(
        "count(hierarchy_path(least(id, 110)))", "sum(id)"
    )
    assert path_count_df.collect()[0][0] == 50_000 - 109
    assert "skew=true" in get_formatted_plan(path_count_df)


@pytest.mark.parametrize(
    ("root", "max_depth", "include_inactive"),
    [(2, 10, False), (2, 1, True), (3, 10, False)],
)
def test_expand_branch_matches_operator_for_single_root(
    spark, make_ledger, root, max_depth, include_inactive
):
    centers = [
        cost_center(1),
        cost_center(2, 1),
        cost_center(3, 2, is_active=False),
        cost_center(4, 3),
        cost_center(5, 2),
        cost_center(6, 5),
    ]
    ledger = make_ledger(
        centers=[*centers, cost_center(7, 2, effective_to_date=date(2026, 1, 1))]
    )
    sql_functions.register_expand_branch(ledger, TODAY)
    branch_df = spark.sql(
        f"FROM expand_branch({root}, {max_depth}, {include_inactive})"
    ).drop("root_cost_center_id")
    assert values(branch_df) == values(
        hierarchy.build_active_tree(
            ledger.centers, TODAY, root, max_depth, include_inactive
        )
    )


def test_allocation_factor_handles_single_budget_all_budgets_and_unknown_basis(
    spark, make_ledger
):
    company = make_company_tables()
    lines = [
        *company["lines"],
        budget_line(2, 4000, 110, 1, 1000),
        budget_line(1, 5000, 999, 1, 100),
    ]
    sql_functions.register_allocation_factor(make_ledger(**company | {"lines": lines}))
    expected = {
        (100, 110, "HEADCOUNT", 1, None): "0.1",
        (100, 999, "EQUAL", None, None): "0.3333333333",
        (100, 110, "REVENUE", 1, 1): "0.2",
        (100, 110, "REVENUE", 1, None): "0.6",
        (100, 999, "EXPENSE", 1, 1): "0.1",
        (100, 110, "revenue", 1, 1): "0",
        (110, 100, "EQUAL", 1, 1): "0",
    }
    arguments_df = spark.createDataFrame(
        list(expected), "a bigint, b bigint, basis string, period bigint, budget bigint"
    )
    actual = arguments_df.selectExpr(
        "struct(*)", "allocation_factor(a, b, basis, period, budget)"
    ).collect()
    assert dict(actual) == {
        arguments: Decimal(factor) for arguments, factor in expected.items()
    }


def test_report_on_another_ledger_does_not_replace_registered_function(
    spark, make_ledger, make_folder
):
    ledger = make_ledger(**make_company_tables())
    sql_functions.register_compare_budgets(ledger)
    assert sql_compare_budgets(spark, make_folder()).isEmpty()
    assert not spark.sql("SELECT * FROM compare_budgets(1, 2)").isEmpty()


def test_compare_budgets_scales_shuffle_partitions_with_input_size(
    spark, make_ledger, monkeypatch
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 100)
    sql_functions.register_compare_budgets(make_ledger(**make_company_tables()))
    variance_df = spark.sql("SELECT * FROM compare_budgets(1, 2, of_type => 'X')")
    assert get_shuffle_partition_counts(variance_df)[0] > 32
    assert values(variance_df, "variance_amount") == [-550, -250, -150, -50]
