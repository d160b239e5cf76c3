"""Propagate charges along weighted edges until convergence.

The edges of each budget, account and period form an independent linear system. Systems are grouped into blocks of
bounded size, and each task iterates over a block in memory, so thousands of iterations need only one shuffle. A system
too large for one block is partitioned by sender, and charges that cross blocks are propagated in another pass.

A nearly closed cycle would need millions of iterations. Systems that have not converged after a few thousand are
solved directly by Gaussian elimination.
"""

import sys
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from closebook.operators.allocation.factors import SOURCE, TARGET
from closebook.plans.joins import skew_join
from closebook.plans.staging import stage
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, PERIOD_ID

SCOPE_KEY = [BUDGET_ID, ACCOUNT_ID, PERIOD_ID]
SENDER_KEY = [*SCOPE_KEY, SOURCE]
RECEIVER_KEY = [*SCOPE_KEY, TARGET]
EDGES_PER_BLOCK = 1 << 20

# Even 10,000 more allocations of this size could not change an amount's last decimal place.
_CONVERGENCE_TOLERANCE = 1e-9
_ITERATIONS_PER_CHECK = 16
_CHECKS_BEFORE_ELIMINATION = 128
# Shares have ten decimal places, so rounding recovers a sender's retained share exactly.
_RETAINED_SHARE_DECIMALS = 12

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def propagate_charges(
    initial_charges: DataFrame,
    shares: DataFrame,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Propagate ``initial_charges`` through ``shares`` and return the total ``charge`` on each edge.

    Initial charges need a target but no source. Each sender's shares must be positive and sum to at most 1, and every
    cycle must have some outflow.
    """
    links = stage(_assign_blocks(shares, edges_per_block))
    pass_results = [
        links.selectExpr(
            *SENDER_KEY, TARGET, "0D AS charge", "true AS leaves_block"
        ).limit(0)
    ]
    pending_charges = initial_charges
    while True:
        inflows = (
            pending_charges.groupBy(*RECEIVER_KEY)
            .agg(expr("double(sum(charge))"))
            .toDF(*SENDER_KEY, "arriving")
        )
        inflows = stage(
            inflows.where(F.abs("arriving") >= _CONVERGENCE_TOLERANCE).join(
                links, SENDER_KEY, "left_semi"
            )
        )
        if inflows.isEmpty():
            return (
                reduce(DataFrame.union, pass_results)
                .groupBy(*SENDER_KEY, TARGET)
                .agg(F.sum("charge").alias("charge"))
            )
        unconverged_edges = skew_join(
            links, inflows.select(*SCOPE_KEY).distinct(), SCOPE_KEY, "left_semi"
        )
        blocks = (
            skew_join(unconverged_edges, inflows, SENDER_KEY, "left")
            .fillna(0, ["arriving"])
            .groupBy("block")
        )
        pass_results.append(
            stage(blocks.applyInPandas(_propagate_block, pass_results[0].schema))
        )
        pending_charges = pass_results[-1].where("leaves_block")


def _assign_blocks(shares: DataFrame, edges_per_block: int) -> DataFrame:
    num_blocks = max(
        shares.count() // edges_per_block + 1,
        shares.sparkSession.sparkContext.defaultParallelism,
    )
    split_counts = shares.groupBy(*SCOPE_KEY).agg(
        expr(f"ceil(count(*) / {edges_per_block}) AS parts")
    )
    block_expr = f"pmod(xxhash64({', '.join(SCOPE_KEY)}, pmod(xxhash64({SOURCE}), parts)), {num_blocks}) AS block"
    return skew_join(shares, split_counts, SCOPE_KEY).selectExpr(
        *shares.columns, block_expr
    )


def _propagate_block(links: pd.DataFrame) -> pd.DataFrame:
    cells = pd.concat(
        [links[SENDER_KEY], links[RECEIVER_KEY].set_axis(SENDER_KEY, axis=1)]
    )
    endpoints = cells.groupby(SENDER_KEY).ngroup().to_numpy().reshape(2, -1)
    system_ids = links.groupby(SCOPE_KEY).ngroup().to_numpy()
    charges = solve_edge_charges(
        endpoints, system_ids, links["share"].to_numpy(), links["arriving"].to_numpy()
    )
    return links[[*SENDER_KEY, TARGET]].assign(
        charge=charges, leaves_block=~np.isin(endpoints[1], endpoints[0])
    )[charges != 0]


def solve_edge_charges(
    endpoints: np.ndarray,
    system_ids: np.ndarray,
    shares: np.ndarray,
    inflows: np.ndarray,
) -> np.ndarray:
    """Return the total charge on each edge, given its endpoints, system ID, share and the inflow at its sender."""
    charges = np.zeros(len(shares))
    active_edges = np.arange(len(shares))
    flows = shares * inflows
    for _ in range(_CHECKS_BEFORE_ELIMINATION):
        nodes, (senders, targets) = np.unique(
            endpoints[:, active_edges], return_inverse=True
        )
        for _ in range(_ITERATIONS_PER_CHECK):
            charges[active_edges] += flows
            flows = (
                shares[active_edges] * np.bincount(targets, flows, len(nodes))[senders]
            )
        is_unconverged = np.isin(
            system_ids[active_edges],
            system_ids[active_edges[np.abs(flows) >= _CONVERGENCE_TOLERANCE]],
        )
        active_edges = active_edges[is_unconverged]
        flows = flows[is_unconverged]
    charges[active_edges] += flows + shares[active_edges] * _solve_by_elimination(
        *endpoints[:, active_edges].tolist(),
        shares[active_edges].tolist(),
        flows.tolist(),
    )
    return charges


def _solve_by_elimination(
    senders: list[int], targets: list[int], shares: list[float], flows: list[float]
) -> list[float]:
    """Return the total inflow at each edge's sender after ``flows`` have fully propagated.

    A center is eliminated by redirecting its inflow to its targets. Its exit share is computed as a sum rather than by
    subtracting from 1, which avoids catastrophic cancellation when it is tiny (Grassmann, Taksar and Heyman, 1985).
    """
    successors = defaultdict(dict)
    predecessors = defaultdict(set)
    total_inflows = defaultdict(float)
    for sender, target, share, flow in zip(
        senders, targets, shares, flows, strict=True
    ):
        successors[sender][target] = successors[sender].get(target, 0) + share
        predecessors[target].add(sender)
        total_inflows[target] += flow
    retained_shares = {
        node: round(1 - sum(out_weights.values()), _RETAINED_SHARE_DECIMALS)
        for node, out_weights in successors.items()
    }

    eliminated = []
    for node in sorted(
        successors, key=lambda node: len(successors[node]) * len(predecessors[node])
    ):
        out_weights = successors.pop(node)
        out_weights.pop(node, None)
        exit_share = retained_shares[node] + sum(out_weights.values())
        in_weights = {
            predecessor: successors[predecessor].pop(node) / exit_share
            for predecessor in predecessors[node]
            if predecessor in successors
        }
        total_inflows[node] /= exit_share
        for target, out_weight in out_weights.items():
            total_inflows[target] += out_weight * total_inflows[node]
            predecessors[target].update(in_weights)
        for predecessor, in_weight in in_weights.items():
            retained_shares[predecessor] += in_weight * retained_shares[node]
            successors[predecessor] |= {
                target: successors[predecessor].get(target, 0) + in_weight * out_weight
                for target, out_weight in out_weights.items()
            }
        eliminated.append((node, in_weights))
    for node, in_weights in reversed(eliminated):
        total_inflows[node] += sum(
            in_weight * total_inflows[predecessor]
            for predecessor, in_weight in in_weights.items()
        )
    return [total_inflows[sender] for sender in senders]
