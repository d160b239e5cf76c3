"""Build a Merkle manifest of a table, with an inclusion proof for every row.

The leaves of each group form a tree with a *subroot*, and the subroots form a top-level tree with the *root*. Every
digest is a lowercase hex SHA-256, and a parent's digest is the hash of its children's concatenated digests.

Proofs are computed by pointer jumping. Each node initially points to its parent, with a proof segment that holds its
siblings. A self-join then appends the target node's segment and adopts its pointer, doubling the distance covered, so
a tree of height h needs log h joins. Sibling leaves share the rest of their path, so leaves are joined last.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
)

from closebook.plans.joins import skew_join
from closebook.plans.ordering import number_rows
from closebook.plans.staging import stage

FAN_OUT = 8

# Leaves are ranked globally across groups. A node covers leaves ``low`` to ``high``. Only leaves have a ``row``.
_NODE_COLUMNS = ["low", "high", "height", "digest", "subroot", "row"]
_NODE_KEY_EXPR = "struct(height, low)"
_SUBROOT_EXPR = "IF(width = 1, digest, NULL) AS subroot"


@dataclass(frozen=True)
class Manifest:
    """A Merkle ``root`` (None for an empty table) and its ``entries``: every row with its ``subroot`` and ``proof``.

    A proof has one step per level, from leaf to root, with the sibling digests ``before`` and ``after`` the node.
    """

    root: str | None
    entries: DataFrame


def leaf_digest(*values: Column | str) -> Column:
    """Hash a row's values, serializing each as ``<byte length>:<text>``, or as ``-`` if null."""
    string_cols = [
        (col(value) if isinstance(value, str) else value).cast("string")
        for value in values
    ]
    fields = [
        concat(octet_length(text).cast("string"), lit(":"), text)
        for text in string_cols
    ]
    return sha2(concat(*(coalesce(field, lit("-")) for field in fields)), 256)


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if neither was modified."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step.before, digest, step.after), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return sha2(
        array_join(transform(proof, lambda step: concat(step.before, step.after)), ""),
        256,
    )


def build_manifest(
    leaves: DataFrame, group_col: str, order: Sequence[str], fan_out: int = FAN_OUT
) -> Manifest:
    """Build a manifest from rows with a ``leaf`` column (see ``leaf_digest``), with one tree per ``group_col`` value.

    Groups are sorted by value and their rows by ``order``, ascending, with nulls first and strings in byte order. Ties
    are broken by the leaf digest, and duplicate rows become separate leaves. The last parent on a level may have fewer
    than ``fan_out`` children, but a group's only leaf is its subroot, and a single subroot is the root.

    Entries preserve all columns except any named ``subroot`` or ``proof``. Drop text columns first, so that empty or
    very long texts only cost the time to hash them. An empty table has no entries.
    """
    if fan_out < 2:
        raise ValueError("A run needs room for two nodes")
    packed = stage(
        leaves.select(col(group_col).alias("label"), struct("*").alias("row"))
    )
    ranked = number_rows(
        packed,
        "low",
        ["label", *(col("row")[name] for name in [*order, "leaf"])],
        after=-1,
    )
    group_sizes = stage(
        ranked.groupBy("label").agg(
            F.min("low").alias("tree"), count("*").alias("width")
        )
    )
    num_trees, max_width, num_leaves = (
        size or 0
        for size in group_sizes.selectExpr(
            "count(*)", "max(width)", "sum(width)"
        ).first()
    )

    leaf_nodes = skew_join(ranked, group_sizes, ["label"]).selectExpr(
        "*",
        "low - tree AS position",
        "low AS high",
        "0 AS height",
        "row.leaf AS digest",
        _SUBROOT_EXPR,
    )
    lower_levels, subroots = _build_tree_levels(
        leaf_nodes, max_width, fan_out, height=0
    )
    subroot_nodes = number_rows(subroots, "position", ["low"], after=-1).selectExpr(
        "*", "0 AS tree", f"{num_trees}L AS width"
    )
    upper_levels, root_node = _build_tree_levels(
        subroot_nodes, num_trees, fan_out, height=len(lower_levels)
    )

    links = _build_parent_links([*lower_levels, *upper_levels], root_node)
    inner_nodes = links.filter("height > 0")
    block_size = isqrt(num_leaves) + 1
    for _ in range(max(len(lower_levels) + len(upper_levels) - 2, 0).bit_length()):
        inner_nodes = stage(_jump(inner_nodes, inner_nodes, block_size))
    root = root_node.selectExpr("max(digest)").first()[0]
    entry = (
        col("row")
        .withField("subroot", coalesce("subroot", lit(root)))
        .withField("proof", col("segment"))
    )
    entries = (
        _jump(links.filter("height = 0"), inner_nodes, block_size)
        .select(entry.alias("entry"))
        .select("entry.*")
    )
    return Manifest(root, entries)


def verify_manifest(manifest: Manifest, leaf: Column | str = "leaf") -> DataFrame:
    """Return the entries with the expected ``root``, the recomputed ``folded_root``, and ``verified`` if they match."""
    root = lit(manifest.root).cast("string")
    with_roots = manifest.entries.withColumns(
        {"root": root, "folded_root": fold_proof(leaf, "proof")}
    )
    return with_roots.withColumn("verified", col("folded_root").eqNullSafe(root))


def audit(manifest: Manifest, leaves: DataFrame, key: str) -> DataFrame:
    """Reconcile the ``leaves`` of a copy of the table against the manifest. Only the root needs to be trusted.

    Returns one row per value of the ``key`` column on either side, including null, with ``key``, ``sealed_rows``
    (expected count), ``found_rows`` (actual count) and ``status``. The status is FORGED if any of the key's entries
    fails verification, otherwise INTACT, MISSING, ADDED, or CHANGED if rows were both removed and added.

    Duplicate rows must occur as often as when the manifest was built, while duplicate manifest entries count once.
    A row deleted along with its entry can only be detected by rebuilding the manifest and comparing roots. Returns no
    rows if both inputs are empty.
    """
    entries = verify_manifest(manifest).select(
        col(key).alias("key"),
        "leaf",
        "verified",
        sha2(to_json("proof"), 256).alias("way"),
    )
    expected = entries.distinct().selectExpr(
        "key", "leaf", "int(verified) AS sealed", "0 AS found", "verified"
    )
    actual = leaves.select(key, "leaf", lit(0), lit(1), lit(True))
    leaf_aggs = [
        "sum(sealed) AS sealed",
        "sum(found) AS found",
        "every(verified) AS verified",
    ]
    status = """CASE WHEN NOT every(verified) THEN 'FORGED' WHEN every(sealed = found) THEN 'INTACT'
        WHEN every(sealed >= found) THEN 'MISSING' WHEN every(sealed <= found) THEN 'ADDED' ELSE 'CHANGED' END"""
    key_aggs = [
        "sum(sealed) AS sealed_rows",
        "sum(found) AS found_rows",
        f"{status} AS status",
    ]
    leaf_counts = (
        expected.union(actual).groupBy("key", "leaf").agg(*map(expr, leaf_aggs))
    )
    return leaf_counts.groupBy("key").agg(*map(expr, key_aggs))


def _build_tree_levels(
    nodes: DataFrame, max_width: int, fan_out: int, height: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the levels above ``nodes``, each with a ``children`` column, and the root node of every tree.

    Each node has a ``position`` among the ``width`` nodes on its level of its ``tree``.
    """
    levels = [nodes]
    null_row = lit(None).cast(nodes.schema["row"].dataType)
    while max_width > fan_out ** (len(levels) - 1):
        parent_keys = [
            "tree",
            f"position DIV {fan_out} AS position",
            f"(width - 1) DIV {fan_out} + 1 AS width",
        ]
        children = sort_array(collect_list(struct(*_NODE_COLUMNS))).alias("children")
        siblings = (
            levels[-1]
            .filter("width > 1")
            .groupBy(*map(expr, parent_keys))
            .agg(children, null_row.alias("row"))
        )
        parents = siblings.selectExpr(
            "*",
            "array_min(children.low) AS low",
            "array_max(children.high) AS high",
            f"{height + len(levels)} AS height",
            "sha2(array_join(children.digest, ''), 256) AS digest",
            _SUBROOT_EXPR,
        )
        levels.append(stage(parents))
    return levels[1:], reduce(
        DataFrame.union,
        (level.filter("width = 1").select(*_NODE_COLUMNS) for level in levels),
    )


def _build_parent_links(levels: list[DataFrame], root_node: DataFrame) -> DataFrame:
    """Return every node with its parent pointer (``up``) and the one-step proof ``segment`` to that parent."""
    step = """struct(
        array_join(slice(digests, 1, position), '') AS before,
        array_join(slice(digests, position + 2, size(digests)), '') AS after)"""
    child_exprs = [
        f"{_NODE_KEY_EXPR} AS up",
        "children.digest AS digests",
        "posexplode(children) AS (position, child)",
    ]
    links = [
        level.selectExpr(*child_exprs).selectExpr(
            "child.*", "up", f"array({step}) AS segment"
        )
        for level in levels
    ]
    empty_segment = (
        "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>) AS segment"
    )
    return reduce(
        DataFrame.union,
        links,
        root_node.selectExpr("*", f"{_NODE_KEY_EXPR} AS up", empty_segment),
    ).drop("digest")


def _jump(nodes: DataFrame, ancestors: DataFrame, block: int) -> DataFrame:
    """Extend each node's proof segment with that of the ancestor it points to. The root points to itself.

    The join key is skewed near the root, where almost all nodes point to the same few ancestors. To salt it, each
    ancestor is replicated once per ``block`` of leaves it covers, and each replica joins only the nodes that start in
    its block.
    """
    salted_ancestors = ancestors.selectExpr(
        f"{_NODE_KEY_EXPR} AS up",
        f"explode(sequence(low DIV {block}, high DIV {block})) AS block",
        "struct(up, segment, subroot) AS ancestor",
    )
    joined = nodes.selectExpr("*", f"low DIV {block} AS block").join(
        salted_ancestors, ["up", "block"], "left"
    )
    update_exprs = {
        "up": "ifnull(ancestor.up, up)",
        "segment": "ifnull(concat(segment, ancestor.segment), segment)",
        "subroot": "ifnull(subroot, ancestor.subroot)",
    }
    return joined.selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in nodes.columns)
    )
