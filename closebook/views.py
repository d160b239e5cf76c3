"""Temporary views that expose the ledger tables and standard reports to SQL users."""

from datetime import date

from pyspark.sql import DataFrame

from closebook.ledger import Ledger
from closebook.operators import hierarchy, reporting
from closebook.operators.allocation import factors, targets
from closebook.operators.descent import TreeTraversal
from closebook.operators.intercompany import balances
from closebook.schemas import CENTER_ID, LEDGER_TABLES
from closebook.session import configure_recursion


def register_views(ledger: Ledger, as_of: date) -> list[str]:
    """Register a lazily evaluated temporary view for each ledger table and report, and return the view names."""
    active_traversal = TreeTraversal.through_live_centers(
        f"DATE '{as_of}'", str(hierarchy.DEFAULT_MAX_DEPTH)
    )
    rule_settings = ledger.rules.drop("target_specification")
    views = {
        **{
            name: table.with_derived(ledger.table(table))
            for name, table in LEDGER_TABLES.items()
        },
        "cost_center_hierarchy": _walk(ledger, TreeTraversal()).select(
            CENTER_ID,
            "parent_cost_center_id",
            "cost_center_name",
            "hierarchy_level",
            "hierarchy_path",
            "is_leaf",
        ),
        "cost_center_live_tree": _walk(ledger, active_traversal).drop(
            "root_cost_center_id"
        ),
        "cost_center_closure": _walk(
            ledger, TreeTraversal(starts_at="true")
        ).selectExpr(
            "root_cost_center_id AS ancestor_id",
            f"{CENTER_ID} AS descendant_id",
            "hierarchy_level AS distance",
        ),
        "budget_summary": reporting.build_budget_summary(ledger),
        "budget_variance": reporting.compute_variance(ledger),
        "allocation_target": rule_settings.join(
            targets.resolve_targets(ledger.rules, ledger.centers), targets.RULE
        ),
        "structural_factor": factors.compute_structural_factors(ledger.centers),
        "intercompany_pair": balances.pair_balances(
            balances.compute_entity_balances(balances.get_intercompany_lines(ledger))
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def _walk(ledger: Ledger, traversal: TreeTraversal) -> DataFrame:
    spark = ledger.centers.sparkSession
    configure_recursion(spark)
    return spark.sql(traversal.over("{centers}"), centers=ledger.centers)
