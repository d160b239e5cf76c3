"""Cost center hierarchy and change history queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from closebook.jobs import upkeep
from closebook.ledger import Ledger
from closebook.operators import hierarchy, history
from closebook.plans.staging import stage
from closebook.queries.common import REPORTING_DATE, unique_function_name, create_store
from closebook.schemas import CENTER_ID, CENTER_CHANGES, CENTERS, JOURNAL_LINES, PERIODS
from closebook.sources.tables import read_table
from closebook.sql_functions import register_expand_branch, register_hierarchy_path

BEFORE_REORGANISATION = datetime(2025, 1, 1)
YEAR_ENDS = (date(2025, 12, 31), date(2026, 12, 31))
CHART_DEPTHS = (3, 20)


def hierarchy_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cost center reachable from a root, with its level, name path and leaf flag."""
    return hierarchy.build_rooted_tree(read_table(spark, data_dir, CENTERS))


def hierarchy_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the active hierarchy as of the reporting date to ten levels, with paths, child counts and weights."""
    return hierarchy.build_active_tree(
        read_table(spark, data_dir, CENTERS), REPORTING_DATE
    ).drop(*hierarchy.OWN_COLUMNS)


def sql_expand_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every cost center's subtree via SQL, including inactive centers, orphaned branches and cycles."""
    function_name = unique_function_name("expand_branch")
    register_expand_branch(
        Ledger.from_parquet(spark, data_dir), REPORTING_DATE, function_name
    )
    return spark.sql(
        f"SELECT * FROM {function_name}(every_root => true, include_inactive => true)"
    )


def sql_expand_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the active hierarchy via SQL as of two year ends, each at overview depth and full depth."""
    function_name = unique_function_name("expand_branch")
    register_expand_branch(
        Ledger.from_parquet(spark, data_dir), REPORTING_DATE, function_name
    )
    queries = (
        f"SELECT DATE '{as_of}' AS as_of_date, {depth} AS max_depth, * EXCEPT (root_cost_center_id)"
        f" FROM {function_name}(as_of => DATE '{as_of}', max_depth => {depth})"
        for as_of in YEAR_ENDS
        for depth in CHART_DEPTHS
    )
    return spark.sql(" UNION ALL ".join(queries))


def sql_hierarchy_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each journal line's cost center name path via SQL, in display and export formats."""
    ledger = Ledger.from_parquet(spark, data_dir)
    function_name = unique_function_name("hierarchy_path")
    register_hierarchy_path(ledger, function_name)
    path_exprs = [
        f"{function_name}({CENTER_ID}) AS hierarchy_path",
        f"{function_name}({CENTER_ID}, '/') AS export_path",
    ]
    return ledger.journal_lines.selectExpr(
        JOURNAL_LINES.id_column, CENTER_ID, *path_exprs
    )


def hierarchy_upward_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a path of up to 20 ancestor names for every cost center in use, even if the hierarchy is invalid."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return hierarchy.build_ancestor_paths(
        ledger.centers,
        ledger.centers.select(CENTER_ID).union(ledger.lines.select(CENTER_ID)),
    )


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure table used for rollups, pairing each cost center with each of its ancestors."""
    return hierarchy.build_transitive_closure(read_table(spark, data_dir, CENTERS))


def hierarchy_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost centers that are unreachable from any root, with their budget amounts."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return hierarchy.find_unrooted_centers(ledger.centers, ledger.lines)


def subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each budget's amounts through the active hierarchy."""
    ledger = Ledger.from_parquet(spark, data_dir)
    ancestry = hierarchy.build_active_ancestry(ledger.centers, REPORTING_DATE)
    return hierarchy.compute_subtree_totals(ledger.budgets, ledger.lines, ancestry)


def cost_center_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed as SCD Type 2 versions with validity intervals."""
    store = create_store(spark, data_dir, "center-history")
    return upkeep.rebuild_center_history(
        store, read_table(spark, data_dir, CENTER_CHANGES)
    )


def cost_center_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the active cost centers as of each period close."""
    versions = history.get_versions(
        history.build_timeline(read_table(spark, data_dir, CENTER_CHANGES))
    )
    return history.get_snapshots_at_close(
        versions, read_table(spark, data_dir, PERIODS)
    )


def cost_center_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending change feed records into the master table and return each cost center's merge action."""
    store = create_store(spark, data_dir, "center-merge")
    merged = upkeep.merge_center_changes(
        store, read_table(spark, data_dir, CENTER_CHANGES)
    )
    return merged.select(
        CENTER_ID, "merge_action", *history.TRACKED_COLUMNS, "modified_date_time"
    )


def reorganisation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of reorganisations since the start of 2025 on each budget's subtree totals."""
    ledger = Ledger.from_parquet(spark, data_dir)
    old_centers = stage(
        history.get_centers_as_of(
            read_table(spark, data_dir, CENTER_CHANGES), BEFORE_REORGANISATION
        )
    )
    return hierarchy.compute_reorganisation_impact(
        ledger.lines, old_centers, ledger.centers
    )
