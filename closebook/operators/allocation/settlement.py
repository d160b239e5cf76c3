"""Solve the allocation systems of each stripe (partition) in one task, using the routes reachable from its cells.

A *route* defines the share that a cost center allocates to a target. It applies to every account in its ``gate``
(account group), and to all budgets and periods unless it specifies one. Cell-level edges far outnumber routes, so
they are materialized only here, for a few systems at a time, and are never shuffled.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from closebook.operators.allocation.circulation import (
    EDGES_PER_BLOCK,
    SCOPE_KEY,
    SENDER_KEY,
    solve_edge_charges,
)
from closebook.operators.allocation.factors import SOURCE, TARGET
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, PERIOD_ID

# A route's ``part`` is a fixed-point integer in units of 1e-10, so checking whether shares sum to 1 is exact.
SHARE_SCALE = 10**10

_BATCHES_AT_ONCE = 128
_CELLS_PER_BATCH = 1 << 14
_MOST_FILL = 1 << 12
_METRICS_SCHEMA = "direct_amount DECIMAL(38, 4), received_amount DOUBLE, passed_on DOUBLE, kept DOUBLE, is_closed BOOLEAN"

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def settle_stripes(
    lines: DataFrame, routes: DataFrame, account_groups: DataFrame, num_stripes: int
) -> DataFrame:
    """Return every reachable cell with its received amount and the ``passed_on`` and ``kept`` fractions of its total.

    Each ``stripe`` must contain complete systems of ``lines``, all reachable ``routes`` and the lines' ``account_groups``.
    """
    combined = lines.unionByName(routes, allowMissingColumns=True).unionByName(
        account_groups, allowMissingColumns=True
    )
    schema = ", ".join([*(f"{name} BIGINT" for name in SENDER_KEY), _METRICS_SCHEMA])
    return (
        combined.repartitionById(num_stripes, "stripe")
        .groupBy("stripe")
        .applyInArrow(_settle_stripe, schema)
    )


def _settle_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells, routing_rows = _aggregate_cells_and_split_rows(batches)
    if not len(cells):
        return
    routes = routing_rows.select(
        [BUDGET_ID, PERIOD_ID, SOURCE, TARGET, "gate", "part"]
    ).filter(pc.field("part").is_valid())
    center_ids = pa.chunked_array(
        [*cells[SOURCE].chunks, *routes[SOURCE].chunks, *routes[TARGET].chunks]
    )
    centers = np.sort(center_ids.unique().drop_null().to_numpy())
    scope_keys = np.column_stack([cells[name].to_numpy() for name in SCOPE_KEY])
    is_system_start = np.append(True, (scope_keys[1:] != scope_keys[:-1]).any(axis=1))
    systems = cells.select(SCOPE_KEY).filter(is_system_start).combine_chunks()
    get_out_edges = _make_edge_resolver(
        systems, centers, routes, routing_rows.select(["gate", ACCOUNT_ID]).drop_null()
    )
    seed_nodes = (np.cumsum(is_system_start) - 1) * len(centers) + np.searchsorted(
        centers, cells[SOURCE].to_numpy()
    )
    amounts = cells["direct_amount"].combine_chunks()
    system_offsets = np.append(np.flatnonzero(is_system_start), len(cells))

    start, batch_size = 0, _CELLS_PER_BATCH
    while start < len(systems):
        end = max(
            np.searchsorted(system_offsets, system_offsets[start] + batch_size, "right")
            - 1,
            start + 1,
        )
        cell_slice = slice(system_offsets[start], system_offsets[end])
        subgraph = _find_reachable_subgraph(
            seed_nodes[cell_slice],
            get_out_edges,
            EDGES_PER_BLOCK if end > start + 1 else np.inf,
        )
        if subgraph is None:
            batch_size //= 2
            continue
        nodes, edges = subgraph
        system_idx, center_idx = np.divmod(nodes, len(centers))
        cell_idx = np.full(len(nodes), -1)
        cell_idx[np.searchsorted(nodes, seed_nodes[cell_slice])] = np.arange(
            cell_slice.start, cell_slice.stop
        )
        direct_amounts = amounts.take(pa.array(cell_idx, mask=cell_idx < 0))
        metrics = _compute_metrics(
            *edges,
            direct_amounts.cast(pa.float64()).fill_null(0).to_numpy(),
            system_idx,
        )
        scope = {name: systems[name].to_numpy()[system_idx] for name in SCOPE_KEY}
        yield pa.record_batch(
            {
                **scope,
                SOURCE: centers[center_idx],
                "direct_amount": direct_amounts,
                **metrics,
            }
        )
        start = end


def _aggregate_cells_and_split_rows(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, pa.Table]:
    """Sum the lines into sorted cells and return the remaining rows separately.

    Aggregation is incremental, so memory scales with the number of distinct cells rather than lines.
    """
    is_line = pc.field("direct_amount").is_valid()
    columns = [*SENDER_KEY, "direct_amount"]
    running_totals = []
    other_rows = []
    for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_AT_ONCE)):
        lines = pa.concat_tables(
            [*running_totals, chunk.select(columns).filter(is_line)],
            promote_options="default",
        )
        totals = lines.group_by(SENDER_KEY, use_threads=False).aggregate(
            [("direct_amount", "sum")]
        )
        running_totals = [
            totals.select([*SENDER_KEY, "direct_amount_sum"]).rename_columns(columns)
        ]
        other_rows.append(chunk.filter(~is_line))
    return running_totals[0].combine_chunks().sort_by(
        [(name, "ascending") for name in SENDER_KEY]
    ), pa.concat_tables(other_rows)


def _make_edge_resolver(
    systems: pa.Table, centers: np.ndarray, routes: pa.Table, groups: pa.Table
) -> Callable[[np.ndarray], Edges]:
    """Build a function that maps nodes to their outgoing edges. A node id is ``system_idx * len(centers) + center_idx``."""

    def encode(column: pa.ChunkedArray, dictionary: pa.Array) -> np.ndarray:
        """Return each value's 1-based index in ``dictionary``, or 0 for a null or missing value."""
        return (
            pc.index_in(column, dictionary).fill_null(-1).to_numpy().astype(np.int64)
            + 1
        )

    budgets, accounts, periods = (systems[name].unique() for name in SCOPE_KEY)
    group_ids = routes["gate"].unique()

    def encode_budget_period(table: pa.Table) -> np.ndarray:
        return (
            encode(table[BUDGET_ID], budgets) * (len(periods) + 1)
            + encode(table[PERIOD_ID], periods)
        ) * (len(centers) + 1)

    keys = encode_budget_period(routes) + encode(routes[SOURCE], pa.array(centers))
    targets, weights = (
        np.searchsorted(centers, routes[TARGET].to_numpy()),
        routes["part"].to_numpy(),
    )
    order = np.lexsort((targets, keys))
    keys, targets, weights, group_codes = (
        keys[order],
        targets[order],
        weights[order],
        encode(routes["gate"], group_ids)[order],
    )
    allowed_pairs = encode(groups["gate"], group_ids) * (len(accounts) + 1) + encode(
        groups[ACCOUNT_ID], accounts
    )
    key_prefixes = encode_budget_period(systems)
    account_codes = encode(systems[ACCOUNT_ID], accounts)

    def get_out_edges(nodes: np.ndarray) -> Edges:
        system, center = np.divmod(nodes, len(centers))
        node_idx, route_idx = _equi_join_indices(
            keys,
            np.concatenate(
                [np.zeros_like(center), center + 1, key_prefixes[system] + center + 1]
            ),
        )
        node_idx %= len(nodes)
        in_group = np.isin(
            group_codes[route_idx] * (len(accounts) + 1)
            + account_codes[system[node_idx]],
            allowed_pairs,
        )
        node_idx = node_idx[in_group]
        route_idx = route_idx[in_group]
        return (
            nodes[node_idx],
            system[node_idx] * len(centers) + targets[route_idx],
            weights[route_idx],
        )

    return get_out_edges


def _find_reachable_subgraph(
    nodes: np.ndarray, get_out_edges: Callable[[np.ndarray], Edges], edge_limit: float
) -> tuple[np.ndarray, Edges] | None:
    """Run a breadth-first search from the sorted ``nodes``.

    Return the reachable nodes and their edges, with endpoints as indices into those nodes,
    or None if the edge count exceeds ``edge_limit``.
    """
    frontier, edge_batches = nodes, []
    while len(frontier):
        edge_batches.append(get_out_edges(frontier))
        targets = np.sort(edge_batches[-1][1])
        if (edge_limit := edge_limit - len(targets)) < 0:
            return None
        targets = targets[np.diff(targets, prepend=-1) > 0]
        frontier = targets[
            nodes.take(np.searchsorted(nodes, targets), mode="clip") != targets
        ]
        nodes = np.sort(np.concatenate([nodes, frontier]), kind="stable")
    sources, targets, weights = map(np.concatenate, zip(*edge_batches, strict=True))
    return nodes, (
        np.searchsorted(nodes, sources),
        np.searchsorted(nodes, targets),
        weights,
    )


def _compute_metrics(
    source: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    own: np.ndarray,
    system: np.ndarray,
) -> dict[str, np.ndarray]:
    total_weight = _sum_by_group(source, weight, len(own))
    is_closed = _in_closed_component(source, target, total_weight >= SHARE_SCALE)
    passed_on = np.minimum(total_weight, SHARE_SCALE) * ~is_closed
    kept = (SHARE_SCALE - passed_on) / SHARE_SCALE
    source, target, weight = _filter_arrays(~is_closed[source], source, target, weight)
    share = weight / np.maximum(total_weight, SHARE_SCALE)[source]

    target_is_sink = passed_on[target] == 0
    absorbed_share = kept + _sum_by_group(
        *_filter_arrays(target_is_sink, source, share), len(own)
    )
    charge = (
        share
        * _solve_by_elimination(
            *_filter_arrays(~target_is_sink, source, target, share), absorbed_share, own
        )[source]
    )
    if (is_dense := np.isin(system[source], system[source[np.isnan(charge)]])).any():
        endpoints = np.stack([source[is_dense], target[is_dense]])
        charge[is_dense] = solve_edge_charges(
            endpoints, system[endpoints[0]], share[is_dense], own[endpoints[0]]
        )
    received = _sum_by_group(target, charge, len(own))
    return {
        "received_amount": received,
        "passed_on": passed_on / SHARE_SCALE,
        "kept": kept,
        "is_closed": is_closed,
    }


def _in_closed_component(
    source: np.ndarray, target: np.ndarray, is_fully_allocated: np.ndarray
) -> np.ndarray:
    """Flag the nodes of fully allocated, strongly connected components that have no outgoing edges.

    Each candidate is labeled with the lowest node it can reach. A node labeled with itself is the root of a
    closed component, unless it can reach a node with a different label.
    """
    is_candidate = is_fully_allocated.copy()
    while (is_exit_edge := is_candidate[source] & ~is_candidate[target]).any():
        is_candidate[source[is_exit_edge]] = False
        source, target = _filter_arrays(is_candidate[source], source, target)
    source, target = _filter_arrays(is_candidate[source], source, target)
    labels = np.arange(len(is_candidate))
    while (labels[target] < labels[source]).any():
        np.minimum.at(labels, source, labels[labels[target]])
    is_internal_edge = labels[source] == labels[target]
    is_member = is_candidate & (labels == np.arange(len(is_candidate)))
    while (
        is_frontier_edge := is_internal_edge & is_member[source] & ~is_member[target]
    ).any():
        is_member[target[is_frontier_edge]] = True
    return is_member & ~np.isin(
        labels, labels[source[is_member[source] & ~is_internal_edge]]
    )


def _solve_by_elimination(
    source: np.ndarray,
    target: np.ndarray,
    share: np.ndarray,
    kept: np.ndarray,
    own: np.ndarray,
) -> np.ndarray:
    """Return each node's direct plus received amount, or NaN where the graph is too dense for Gaussian elimination.

    Each sweep eliminates an independent set of nodes by redirecting their inflows to their targets. Pivots are
    summed from the kept and outgoing shares, not computed as 1 minus the self-loop share, so tiny pivots stay accurate.
    """
    sweeps = []
    max_edges = 2 * len(share)
    pivots = np.ones(len(own))
    rng = np.random.default_rng(0)
    while num_nodes := len(own):
        self_loop_nodes = source[source == target]
        source, target, share = _filter_arrays(source != target, source, target, share)
        edge_keys, edge_idx = np.unique(
            source * num_nodes + target, return_inverse=True
        )
        (source, target), share = np.divmod(edge_keys, num_nodes), _sum_by_group(
            edge_idx, share, len(edge_keys)
        )
        pivots[self_loop_nodes] = (kept + _sum_by_group(source, share, num_nodes))[
            self_loop_nodes
        ]

        fill_in = np.bincount(source, minlength=num_nodes) * np.bincount(
            target, minlength=num_nodes
        )
        rank = fill_in + rng.random(num_nodes)
        eliminated = fill_in <= _MOST_FILL
        eliminated[np.where(rank[source] > rank[target], source, target)] = False
        if len(share) > max_edges or not eliminated.any():
            break
        predecessor, pivot_node, inflow = _filter_arrays(
            eliminated[target], source, target, share
        )
        inflow = inflow / pivots[pivot_node]
        partial_totals = own / pivots
        sweeps.append((eliminated, partial_totals, predecessor, pivot_node, inflow))
        own = own + _sum_by_group(
            target, share * (partial_totals * eliminated)[source], num_nodes
        )
        kept = kept + _sum_by_group(predecessor, inflow * kept[pivot_node], num_nodes)

        in_idx, out_idx = _equi_join_indices(source, pivot_node)
        remaining_edges = _filter_arrays(
            ~eliminated[source] & ~eliminated[target], source, target, share
        )
        fill_edges = (
            predecessor[in_idx],
            target[out_idx],
            inflow[in_idx] * share[out_idx],
        )
        source, target, share = map(
            np.concatenate, zip(remaining_edges, fill_edges, strict=True)
        )
        new_idx = np.cumsum(~eliminated) - 1
        source, target, (own, kept, pivots) = (
            new_idx[source],
            new_idx[target],
            _filter_arrays(~eliminated, own, kept, pivots),
        )

    totals = np.full(len(own), np.nan)
    for eliminated, partial_totals, predecessor, pivot_node, inflow in reversed(sweeps):
        partial_totals[~eliminated] = totals
        totals = partial_totals + _sum_by_group(
            pivot_node, inflow * partial_totals[predecessor], len(eliminated)
        )
    return totals


def _equi_join_indices(
    keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``probe_keys`` and the sorted ``keys`` for every matching pair."""
    match_starts = np.searchsorted(keys, probe_keys)
    match_counts = np.searchsorted(keys, probe_keys, "right") - match_starts
    probe_idx = np.repeat(np.arange(len(probe_keys)), match_counts)
    return probe_idx, (match_starts + match_counts - np.cumsum(match_counts))[
        probe_idx
    ] + np.arange(len(probe_idx))


def _sum_by_group(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(groups, values, count).astype(float, copy=False)


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [array[indices] for array in arrays]
