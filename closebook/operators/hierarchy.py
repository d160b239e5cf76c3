"""Cost-center hierarchy operations: paths, transitive closure, defect detection and subtree totals.

Parent references are entered manually, so cycles and missing parents are expected and never fail a job.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, broadcast, col, expr, reverse

from closebook.functions.money import zero_if_null, total
from closebook.functions.times import is_effective_on
from closebook.plans.chains import follow_links, compute_chain_paths
from closebook.plans.joins import skew_join, build_report_grid
from closebook.plans.sizing import fits_broadcast, repartition_by_input_size
from closebook.plans.staging import run_concurrently
from closebook.schemas import BUDGET_ID, CENTER_ID

PATH_DELIMITER = " > "
DEFAULT_MAX_DEPTH = 10
DEFAULT_MAX_NAMES = 20
OWN_COLUMNS = ["cost_center_code", "cost_center_name", "parent_cost_center_id"]

_NODE_COLUMNS = ("cost_center_id AS id", "parent_cost_center_id AS link")

# 1-based position in a center's ancestor chain where a cycle starts, or null if there is no cycle.
_CYCLE_START = "CAST(nullif(array_position(ids, element_at(parents, -1)), 0) AS INT)"

# Level, top-down paths and cumulative weight, derived from a center's chain up to its root.
_PATH_COLUMNS = [
    "size(ids) - 1 AS hierarchy_level",
    f"array_join(reverse(names), '{PATH_DELIMITER}') AS hierarchy_path",
    "array_join(transform(reverse(ids), node -> format_string('%010d', node)), '/') AS sort_path",
    """aggregate(
        reverse(weights),
        CAST(1 AS DECIMAL(18, 10)),
        (product, weight) -> try_cast(product * ifnull(weight, 1BD) AS DECIMAL(18, 10))
    ) AS cumulative_weight""",
]


def build_ancestry(centers: DataFrame) -> DataFrame:
    """Return each center with its ``ancestor_ids``, ordered from the center itself upward, without duplicates."""
    return compute_chain_paths(centers.selectExpr(*_NODE_COLUMNS)).selectExpr(
        "id AS cost_center_id", "ids AS ancestor_ids"
    )


def build_transitive_closure(centers: DataFrame) -> DataFrame:
    """Return every (ancestor, descendant) pair with its distance. A center is its own ancestor at distance 0."""
    return (
        build_ancestry(centers)
        .selectExpr(
            "cost_center_id AS descendant_id",
            "posexplode(ancestor_ids) AS (distance, ancestor_id)",
        )
        .select("ancestor_id", "descendant_id", "distance")
    )


def explode_to_ancestors(
    df: DataFrame, tree: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Explode each row over its center's ``ancestor_ids``, dropping rows whose center is not in ``tree``.

    Pre-aggregate ``df``. The downstream aggregation combines map-side, so a root receives one row per
    task and key regardless of its subtree size. If the cardinality of the other keys is too high for
    partial aggregation to help, pass them as ``partition_by`` instead. A tree small enough to
    broadcast is joined after that repartition, which keeps the ancestor arrays out of the shuffle.
    """
    ancestors = tree.select(CENTER_ID, "ancestor_ids")
    if not partition_by:
        joined = skew_join(df, ancestors, [CENTER_ID])
    elif fits_broadcast(ancestors):
        joined = skew_join(
            repartition_by_input_size(df, *partition_by),
            broadcast(ancestors),
            [CENTER_ID],
        )
    else:
        joined = repartition_by_input_size(
            skew_join(df, ancestors, [CENTER_ID]), *partition_by
        )
    return joined.selectExpr(
        *(
            f"explode(ancestor_ids) AS {CENTER_ID}" if name == CENTER_ID else name
            for name in df.columns
        )
    )


def build_rooted_tree(centers: DataFrame, delimiter: str = PATH_DELIMITER) -> DataFrame:
    """Return every center reachable from a root, with its level, name path and leaf flag."""
    chains = compute_chain_paths(
        centers.selectExpr(*_NODE_COLUMNS, "cost_center_name AS names")
    ).filter("link IS NULL")
    parents = centers.selectExpr(
        "parent_cost_center_id AS id", "true AS has_children"
    ).distinct()
    return (
        chains.join(parents, "id", "left")
        .withColumn("hierarchy_path", array_join(reverse("names"), delimiter))
        .selectExpr(
            "id AS cost_center_id",
            "get(ids, 1) AS parent_cost_center_id",
            "names[0] AS cost_center_name",
            "size(ids) - 1 AS hierarchy_level",
            "hierarchy_path",
            "has_children IS NULL AS is_leaf",
        )
    )


def build_active_ancestry(
    centers: DataFrame, as_of: date, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Like ``build_ancestry``, but limited to the centers that ``build_active_tree`` returns."""
    nodes = _get_active_nodes(
        centers, as_of, root_id=None, include_inactive=False
    ).select("id", "link")
    return _trace_within_depth(nodes, max_depth).selectExpr(
        "id AS cost_center_id", "ids AS ancestor_ids"
    )


def build_active_tree(
    centers: DataFrame,
    as_of: date,
    root_id: int | None = None,
    max_depth: int = DEFAULT_MAX_DEPTH,
    include_inactive: bool = False,
) -> DataFrame:
    """Build the tree of active centers effective on ``as_of``, with paths, child counts and cumulative weights.

    Excluding a center also excludes its subtree. Without ``root_id``, every parentless center is a root, even if
    inactive or not in effect. A cumulative weight that overflows is null, as are those of all descendants.
    """
    nodes = _get_active_nodes(centers, as_of, root_id, include_inactive)
    chains = _trace_within_depth(nodes, max_depth)
    if root_id is not None:
        chains = chains.filter(f"element_at(ids, -1) = {root_id:d}")
    active_child_counts = nodes.groupBy(expr("link AS id")).agg(
        expr("count(*) AS live_children")
    )
    children = centers if include_inactive else centers.filter("is_active")
    parents = children.selectExpr(
        "parent_cost_center_id AS id", "true AS has_children"
    ).distinct()
    return (
        chains.join(centers.selectExpr("cost_center_id AS id", *OWN_COLUMNS), "id")
        .join(active_child_counts, "id", "left")
        .join(parents, "id", "left")
        .selectExpr(
            "id AS cost_center_id",
            *OWN_COLUMNS,
            *_PATH_COLUMNS,
            f"IF(size(ids) > {max_depth:d}, 0, ifnull(live_children, 0)) AS child_count",
            "has_children IS NULL AS is_leaf",
        )
    )


def get_ancestor_names(
    centers: DataFrame, max_names: int = DEFAULT_MAX_NAMES
) -> DataFrame:
    """Return each center with the ``names`` that ``build_ancestor_paths`` concatenates. Evaluation is fully lazy."""
    chains = follow_links(
        centers.selectExpr(*_NODE_COLUMNS, "array(cost_center_name) AS passed"),
        max_names,
    )
    return chains.selectExpr("id AS cost_center_id", "reverse(passed) AS names")


def build_ancestor_paths(
    centers: DataFrame,
    center_ids: DataFrame,
    max_names: int | None = DEFAULT_MAX_NAMES,
    delimiter: str = PATH_DELIMITER,
) -> DataFrame:
    """Build a path of the nearest ancestors' names for each distinct ``cost_center_id`` in ``center_ids``.

    Traversal stops at a root, at a missing parent or at ``max_names``; a cycle repeats until that limit.
    Without a limit, each ancestor appears once. An unknown id gets a null path.
    """
    nodes = centers.selectExpr(
        *_NODE_COLUMNS, "parent_cost_center_id AS parents", "cost_center_name AS names"
    )
    names_expr = "names"
    if max_names is not None:
        cycle = f"slice(names, {_CYCLE_START}, size(names))"
        repeated_cycle = (
            f"flatten(array_repeat(ifnull({cycle}, array()), {max_names:d}))"
        )
        names_expr = f"slice(concat(names, {repeated_cycle}), 1, {max_names:d})"
    paths = compute_chain_paths(nodes, max_names).selectExpr(
        "id AS cost_center_id", f"{names_expr} AS names"
    )
    return (
        center_ids.select(CENTER_ID)
        .distinct()
        .join(paths, CENTER_ID, "left")
        .withColumn("hierarchy_path", array_join(reverse("names"), delimiter))
        .selectExpr(
            CENTER_ID, "hierarchy_path", "ifnull(array_size(names), 0) AS name_count"
        )
    )


def find_unrooted_centers(centers: DataFrame, lines: DataFrame) -> DataFrame:
    """Find centers unreachable from any root, with the defect type and the amount missing from group totals.

    ``anchor_id`` is the center to fix: the last one before a missing parent, or the lowest id in a cycle.
    """
    unrooted = (
        compute_chain_paths(
            centers.selectExpr(*_NODE_COLUMNS, "parent_cost_center_id AS parents")
        )
        .filter("link IS NOT NULL")
        .selectExpr("id AS cost_center_id", "ids", f"{_CYCLE_START} AS loop_start")
        .selectExpr(
            CENTER_ID,
            "CASE WHEN loop_start IS NULL THEN 'LOST_PARENT' WHEN loop_start = 1 THEN 'ON_LOOP'"
            " ELSE 'BELOW_LOOP' END AS defect",
            "ifnull(array_min(slice(ids, loop_start, size(ids))), element_at(ids, -1)) AS anchor_id",
        )
    )
    totals = lines.groupBy(CENTER_ID).agg(
        expr("count(*) AS line_count"), expr("sum(final_amount) AS stranded_amount")
    )
    return unrooted.join(totals, CENTER_ID, "left").withColumns(
        {
            "line_count": expr("ifnull(line_count, 0)"),
            "stranded_amount": zero_if_null("stranded_amount"),
        }
    )


def compute_subtree_totals(
    budgets: DataFrame, lines: DataFrame, tree: DataFrame
) -> DataFrame:
    """Compute the direct total and the subtree total for every budget and every center in ``tree``."""
    direct_totals = _center_totals(lines).withColumn("own_center_id", col(CENTER_ID))
    totals = (
        explode_to_ancestors(direct_totals, tree)
        .groupBy(BUDGET_ID, CENTER_ID)
        .agg(
            expr("sum(IF(own_center_id = cost_center_id, amount, 0)) AS own"),
            expr("sum(amount) AS subtree"),
        )
    )
    return (
        build_report_grid(tree.select(CENTER_ID), CENTER_ID, budgets.select(BUDGET_ID))
        .join(totals, [BUDGET_ID, CENTER_ID], "left")
        .select(
            BUDGET_ID,
            CENTER_ID,
            zero_if_null("own").alias("own_amount"),
            zero_if_null("subtree").alias("subtree_amount"),
        )
    )


def compute_reorganisation_impact(
    lines: DataFrame, old_centers: DataFrame, new_centers: DataFrame
) -> DataFrame:
    """Return the subtree totals that differ between two versions of the tree, per budget and center."""
    old_tree, new_tree = run_concurrently(
        lines.sparkSession,
        lambda: build_ancestry(old_centers),
        lambda: build_ancestry(new_centers),
    )
    trees = old_tree.selectExpr("*", "true AS is_old").unionByName(
        new_tree.selectExpr("*", "false AS is_old")
    )
    return (
        skew_join(_center_totals(lines), trees, [CENTER_ID])
        .selectExpr(
            BUDGET_ID, f"explode(ancestor_ids) AS {CENTER_ID}", "is_old", "amount"
        )
        .groupBy(BUDGET_ID, CENTER_ID)
        .agg(
            total("IF(is_old, amount, 0)").alias("old_amount"),
            total("IF(is_old, 0, amount)").alias("new_amount"),
        )
        .filter("old_amount != new_amount")
        .withColumn("moved_amount", zero_if_null("new_amount - old_amount"))
    )


def _center_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(BUDGET_ID, CENTER_ID).agg(expr("sum(final_amount) AS amount"))


def _get_active_nodes(
    centers: DataFrame, as_of: date, root_id: int | None, include_inactive: bool
) -> DataFrame:
    """Return the centers eligible for traversal, with the parent link of ``root_id`` set to null."""
    is_eligible = (
        is_effective_on(as_of)
        if include_inactive
        else is_effective_on(as_of) & col("is_active")
    )
    parent_expr = "parent_cost_center_id"
    if root_id is None:
        is_eligible |= expr("parent_cost_center_id IS NULL")
    else:
        parent_expr = f"IF(cost_center_id = {root_id:d}, NULL, {parent_expr})"
    return centers.filter(is_eligible).selectExpr(
        "cost_center_id AS id",
        f"{parent_expr} AS link",
        "cost_center_name AS names",
        "allocation_weight AS weights",
    )


def _trace_within_depth(nodes: DataFrame, max_depth: int) -> DataFrame:
    return compute_chain_paths(nodes, max_depth + 1).filter(
        f"link IS NULL AND size(ids) <= {max_depth + 1:d}"
    )
