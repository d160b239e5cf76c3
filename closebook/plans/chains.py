"""Iterative link traversal for parent hierarchies, lineage and prerequisites.

Each row has at most one outgoing link. Traversal uses pointer jumping: each iteration joins the
unresolved rows to the previous iteration's result, so a chain of length n takes O(log n)
iterations. Links may form cycles or reference missing rows.
"""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closebook.plans.staging import stage

_JUMPS_PER_PASS = 3


def compute_chain_paths(nodes: DataFrame, min_depth: int | None = None) -> DataFrame:
    """Return the full path starting at each node.

    ``nodes`` has a unique ``id``, a ``link`` and any payload columns. The result adds ``ids``, the
    distinct nodes on the path starting with the node itself, and turns each payload column into
    an array aligned with ``ids``. ``link`` is null if the path ends at a node with no link.

    If ``min_depth`` is set, paths longer than that may be incomplete.
    """
    payload_cols = [name for name in nodes.columns if name not in ("id", "link")]
    array_cols = ["ids", *payload_cols]
    initial = nodes.selectExpr(
        "id",
        "link",
        "link IS NOT NULL AS is_open",
        "array(id) AS ids",
        *(f"array({name}) AS {name}" for name in payload_cols),
    )

    def truncate_cycles(chains: DataFrame) -> DataFrame:
        """Mark cyclic chains as resolved and truncate them before the first repeated node."""
        truncated_length = (
            "IF(array_contains(ids, link), size(array_distinct(ids)), NULL)"
        )
        return chains.selectExpr("*", f"{truncated_length} AS lap").selectExpr(
            "id",
            "link",
            "is_open AND lap IS NULL AS is_open",
            *(
                f"IF(lap IS NULL, {name}, slice({name}, 1, lap)) AS {name}"
                for name in array_cols
            ),
        )

    iterations = _iterate_pointer_jumps(
        initial,
        {name: f"concat({name}, next.{name})" for name in array_cols},
        truncate_cycles,
    )
    depth = 1
    while True:
        updated, all_chains = next(iterations)
        depth *= _JUMPS_PER_PASS + 1
        if (min_depth is not None and depth >= min_depth) or updated.filter(
            "is_open"
        ).isEmpty():
            return all_chains.drop("is_open")


def follow_links(nodes: DataFrame, steps: int) -> DataFrame:
    """Concatenate the ``passed`` arrays of the first ``steps`` nodes on each chain, starting with the node itself.

    Cycles are traversed repeatedly. The result is lazy and the query plan doubles in size as ``steps`` doubles,
    so use this for a few dozen steps at most.
    """
    if steps <= 1:
        return nodes
    half_chains = follow_links(nodes, steps // 2)
    return reduce(_extend_chains, [half_chains, nodes][: 1 + steps % 2], half_chains)


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Find the terminal id of each chain without materializing its path.

    ``links`` has a unique ``id`` and a non-null ``link``. The result has ``id``, ``end_id`` (the
    first link with no matching id) and ``hop_count``. The last two are null if the chain enters a cycle.
    """
    iterations = _iterate_pointer_jumps(
        links.selectExpr("id", "link", "true AS is_open", "1L AS hops"),
        {"hops": "hops + next.hops"},
    )
    while True:
        updated, all_chains = next(iterations)
        # Each iteration resolves at least the shortest acyclic chain, so no progress means only cycles remain.
        if not updated.selectExpr("bool_or(is_open) AND bool_or(NOT is_open)").first()[
            0
        ]:
            return all_chains.selectExpr(
                "id",
                "IF(is_open, NULL, link) AS end_id",
                "CAST(IF(is_open, NULL, hops) AS INT) AS hop_count",
            )


def _extend_chains(chains: DataFrame, onward: DataFrame) -> DataFrame:
    def with_open_flag(rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", "link IS NOT NULL AS is_open")

    successors = with_open_flag(onward).selectExpr("id AS next_id", "struct(*) AS next")
    extended = _jump(
        with_open_flag(chains), successors, {"passed": "concat(passed, next.passed)"}
    )
    return extended.selectExpr("id", "IF(is_open, link, NULL) AS link", "passed")


def _iterate_pointer_jumps(
    initial: DataFrame,
    merge_exprs: dict[str, str],
    postprocess: Callable[[DataFrame], DataFrame] = lambda chains: chains,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the updated rows and the state of all rows after each pointer-jumping iteration.

    ``merge_exprs`` maps each column to a SQL expression that merges it with ``next``, the currently linked row.
    ``postprocess`` is applied at the end of each iteration.
    """
    resolved: list[DataFrame] = []
    pending = all_chains = initial
    while True:
        successors = all_chains.selectExpr("id AS next_id", "struct(*) AS next")
        for _ in range(_JUMPS_PER_PASS):
            pending = _jump(pending, successors, merge_exprs)
        updated = stage(postprocess(pending))
        all_chains = reduce(DataFrame.unionByName, resolved, updated)
        yield updated, all_chains
        resolved.append(updated.filter("NOT is_open"))
        pending = updated.filter("is_open")


def _jump(
    chains: DataFrame, successors: DataFrame, merge_exprs: dict[str, str]
) -> DataFrame:
    # Resolved chains join on their own id to avoid skew: their null links would all hash to one partition.
    joined = chains.join(successors, expr("IF(is_open, link, id) = next_id"), "left")
    can_advance = "is_open AND next_id IS NOT NULL"
    return joined.selectExpr(
        "id",
        f"IF({can_advance}, next.link, link) AS link",
        f"{can_advance} AND next.is_open AS is_open",
        *(
            f"IF({can_advance}, {merge_expr}, {name}) AS {name}"
            for name, merge_expr in merge_exprs.items()
        ),
    )
