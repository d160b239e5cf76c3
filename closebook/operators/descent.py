"""Top-down, level-by-level traversal of the cost center tree in SQL.

The traversal is a recursive CTE, so it is evaluated lazily and joins only as many levels as exist, up to the depth
limit. This suits views and SQL functions, whose arguments are not known in advance. Jobs that need full ancestor
chains use ``hierarchy`` instead, which takes fewer passes but is evaluated eagerly.
"""

from __future__ import annotations

from dataclasses import dataclass

from closebook.operators.hierarchy import OWN_COLUMNS, PATH_DELIMITER

# Spark requires a recursion limit. The traversal terminates regardless: each center has one parent and the root is never revisited.
_MAX_RECURSION_LEVEL = 2**31 - 1

# The MERGE hints stop Spark from collecting and broadcasting the cost centers again at every level of every traversal.
_TRAVERSAL_SQL = """WITH RECURSIVE walk MAX RECURSION LEVEL {any_depth} AS (
    SELECT cost_center_id AS root_cost_center_id, parent_cost_center_id AS above_root_id, cost_center_id, {own},
        0 AS hierarchy_level, cost_center_name AS hierarchy_path, format_string('%010d', cost_center_id) AS sort_path,
        try_cast(ifnull(allocation_weight, 1BD) AS DECIMAL(18, 10)) AS cumulative_weight
    FROM {centers} WHERE ({starts_at}) AND {max_depth} >= 0
    UNION ALL
    SELECT /*+ MERGE(child) */ root_cost_center_id, above_root_id, child.cost_center_id, {childs_own},
        hierarchy_level + 1, concat(hierarchy_path, '{delimiter}', child.cost_center_name),
        concat(sort_path, format_string('/%010d', child.cost_center_id)),
        try_cast(cumulative_weight * ifnull(allocation_weight, 1BD) AS DECIMAL(18, 10))
    FROM walk JOIN (SELECT * FROM {centers} WHERE {passes}) child ON child.parent_cost_center_id = walk.cost_center_id
    WHERE hierarchy_level < {max_depth} AND child.cost_center_id != root_cost_center_id
)
SELECT /*+ MERGE(children) */ walk.* EXCEPT (above_root_id),
    IF(hierarchy_level < {max_depth}, ifnull(passing, 0), bigint(above_root_id <=> cost_center_id)) AS child_count,
    ifnull(counting, 0) = 0 AS is_leaf
FROM walk LEFT JOIN (
    SELECT parent_id, count_if(passes) AS passing, count_if(counts) AS counting
    FROM (SELECT parent_cost_center_id AS parent_id, {passes} AS passes, {counts_as_child} AS counts FROM {centers})
    GROUP BY parent_id
) children ON parent_id = cost_center_id"""


@dataclass(frozen=True)
class TreeTraversal:
    """A tree traversal defined by SQL predicates on a cost center and a ``max_depth``.

    ``starts_at`` selects the roots and ``passes`` filters their descendants. A center that fails the filter is pruned
    along with its subtree. A center is a leaf if none of its children, visited or not, satisfies ``counts_as_child``.
    """

    starts_at: str = "parent_cost_center_id IS NULL"
    passes: str = "true"
    counts_as_child: str = "true"
    max_depth: str = str(_MAX_RECURSION_LEVEL)

    @classmethod
    def through_live_centers(
        cls, as_of: str, max_depth: str, include_inactive: str = "false"
    ) -> TreeTraversal:
        """Create a traversal from all top-level roots, regardless of status, through active centers effective on ``as_of``."""
        status_filter = f"({include_inactive} OR is_active)"
        date_filter = f"ifnull(effective_from_date <= {as_of}, true) AND ifnull(effective_to_date >= {as_of}, true)"
        return cls(
            passes=f"{status_filter} AND {date_filter}",
            counts_as_child=status_filter,
            max_depth=max_depth,
        )

    def over(self, centers_view: str) -> str:
        """Build the query over ``centers_view``. It returns ``root_cost_center_id`` and the ``build_active_tree`` columns."""
        column_lists = {
            "own": ", ".join(OWN_COLUMNS),
            "childs_own": ", ".join(f"child.{name}" for name in OWN_COLUMNS),
        }
        return _TRAVERSAL_SQL.format(
            centers=centers_view,
            any_depth=_MAX_RECURSION_LEVEL,
            delimiter=PATH_DELIMITER,
            **column_lists,
            **vars(self),
        )
