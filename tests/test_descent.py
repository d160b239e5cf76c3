from closebook import sql_functions
from tests.comparing import get_formatted_plan
from tests.rows import TODAY, cost_center


def test_hierarchy_traversal_does_not_broadcast_small_center_table(spark, make_ledger):
    sql_functions.register_expand_branch(
        make_ledger(centers=[cost_center(1), cost_center(2, 1), cost_center(3, 2)]),
        TODAY,
    )
    tree = spark.sql(
        "SELECT cost_center_id, hierarchy_level, child_count FROM expand_branch()"
    )
    assert sorted(tree.collect()) == [(1, 0, 1), (2, 1, 1), (3, 2, 0)]
    plan = get_formatted_plan(tree)
    assert "Broadcast" not in plan and "strategy=merge" in plan
