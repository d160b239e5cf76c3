"""Build the segmentation lattice for a batch of texts and sample distinct paths from it.

Sampling uses A* search on Gumbel-perturbed scores (Maddison et al., 2014; Kool et al., 2019). The priority queue holds
branches: sets of paths that share a prefix, scored by their maximum perturbed log probability. The lattice's backward
sums make the heuristic exact, so the best branch can be followed directly to its best path, and the branches that
diverge from that path are added to the queue. The first k paths are a sample without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, concat_ranges
from closebook.llm.pieces.model import PieceModel
from closebook.llm.words import EncodedWords, get_utf8_buffers

_END = -1
_NO_EDGES = np.empty(0, np.int64)

# Forks with a combined probability below e ** -100 of their branch can never be sampled in double precision.
_HORIZON = 100.0

# Each step is vectorised across chunks. Beyond this many bytes, too few chunks remain for that to be efficient.
_LONG_CHUNK = 256
_NODES_AT_ONCE = 1 << 16


class Sample(NamedTuple):
    """A segmentation with its log probability and log inclusion probability."""

    piece_ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _SampledPath(NamedTuple):
    """A random path through the chunks of one or more texts. The edges of chunk ``i`` begin at ``offsets[i]``."""

    edges: np.ndarray
    offsets: np.ndarray


@dataclass(order=True, slots=True)
class _Branch:
    """The set of paths that start with ``prefix`` and whose next edge is not in ``tried``. Lower cost is better."""

    cost: float
    prefix: np.ndarray = field(compare=False)
    tried: tuple[int, ...] = field(compare=False)


class Lattice:
    """A segmentation lattice with one node per byte of each distinct chunk.

    Texts are split into chunks at boundaries that no piece can span, and duplicate chunks share their nodes.

    A node's outgoing edges are ``first_edge[node]:first_edge[node + 1]``. Each has a ``piece``, a ``target`` node and
    a transition probability, ``chance``. A path's weight is its pieces' probability ** ``alpha``.
    """

    def __init__(self, model: PieceModel, texts: pa.Array, alpha: float) -> None:
        data, self._text_offsets = get_utf8_buffers(texts)
        self._chunks = EncodedWords.cut(data, self._text_offsets, model.breaks(data))
        chunk_bytes, self._borders = get_utf8_buffers(self._chunks.distinct)
        sizes = np.diff(self._borders)
        self._chunk_positions = sizes_to_offsets(sizes[self._chunks.codes])
        remaining_bytes = np.repeat(self._borders[1:], sizes) - np.arange(
            len(chunk_bytes)
        )

        self.first_edge, self.piece = _build_edges(model, chunk_bytes, remaining_bytes)
        source = offsets_to_segment_ids(self.first_edge)
        length = model.lengths.take(self.piece)
        self._is_last = length == remaining_bytes[source]
        self.target = np.where(self._is_last, _END, source + length)
        weight = (alpha * model.log_probs).take(self.piece)
        backward_sums = self._backward_sums(weight, sizes)
        self.log_chance = np.minimum(
            weight + backward_sums[self.target] - backward_sums[source], 0
        )
        self.chance = np.exp(self.log_chance)

    def sample(
        self, rngs: Sequence[np.random.Generator], count: int
    ) -> Iterator[list[Sample]]:
        """Yield ``count`` distinct segmentations per text, or all of them if it has fewer, using one RNG per text."""
        walks = [self._walk(rngs) for _ in range(count)]
        offsets = self._chunks.offsets
        for rng, start, stop in zip(rngs, offsets, offsets[1:], strict=False):
            yield self._search(
                [
                    _SampledPath(walk.edges, walk.offsets[start : stop + 1])
                    for walk in walks
                ],
                rng,
            )

    def _backward_sums(self, weight: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute the log of the total weight of all paths from each node to the end of its chunk."""
        backward_sums = np.zeros(len(self.first_edge))
        degrees = np.diff(self.first_edge)
        for chunk in np.flatnonzero(sizes > _LONG_CHUNK):
            start, stop = self._borders[chunk : chunk + 2]
            for end in range(stop, start, -_NODES_AT_ONCE):
                self._sum_back(
                    max(end - _NODES_AT_ONCE, start), end, weight, backward_sums
                )
        nodes = self._borders[1:][sizes <= _LONG_CHUNK] - 1
        sizes = sizes[sizes <= _LONG_CHUNK]
        while len(nodes):
            counts = degrees[nodes]
            edges = concat_ranges(self.first_edge[nodes], counts)
            segment_ids = np.repeat(np.arange(len(nodes)), counts)
            terms = weight[edges] + backward_sums[self.target[edges]]
            max_terms = np.full(len(nodes), -np.inf)
            np.maximum.at(max_terms, segment_ids, terms)
            backward_sums[nodes] = max_terms + np.log(
                np.bincount(segment_ids, np.exp(terms - max_terms[segment_ids]))
            )
            nodes = nodes[sizes > 1] - 1
            sizes = sizes[sizes > 1] - 1
        return backward_sums

    def _sum_back(
        self, start: int, stop: int, weight: np.ndarray, backward_sums: np.ndarray
    ) -> None:
        """Fill in the backward sums for nodes ``start:stop`` of a long chunk, given the sums of later nodes."""
        edges = slice(self.first_edge[start], self.first_edge[stop])
        weights = weight[edges].tolist()
        targets = np.maximum(self.target[edges] - start, _END).tolist()
        edge_offsets = (self.first_edge[start : stop + 1] - edges.start).tolist()
        sums = [
            *backward_sums[start : max(stop, start + max(targets) + 1)].tolist(),
            0.0,
        ]
        for node in reversed(range(stop - start)):
            terms = [
                weights[edge] + sums[targets[edge]]
                for edge in range(edge_offsets[node], edge_offsets[node + 1])
            ]
            max_term = max(terms)
            sums[node] = max_term + math.log(
                sum([math.exp(term - max_term) for term in terms])
            )
        backward_sums[start:stop] = sums[: stop - start]

    def _walk(self, rngs: Sequence[np.random.Generator]) -> _SampledPath:
        """Sample a random path through all chunks at once. ``_descend`` reuses it for the chunks after a fork."""
        sizes = np.diff(self._text_offsets).tolist()
        draws = np.concatenate(
            [
                rng.random(size, np.float32)
                for rng, size in zip(rngs, sizes, strict=True)
            ]
        )
        sampled_edges = np.full(len(draws), -1, np.int32)
        nodes = self._borders[self._chunks.codes]
        positions = self._chunk_positions[:-1]
        is_long = np.diff(self._chunk_positions) > _LONG_CHUNK
        for node, position in zip(nodes[is_long], positions[is_long], strict=True):
            edges = self._walk_alone(
                node, draws[position : position + self._room(node)]
            )
            sampled_edges[position : position + len(edges)] = edges
        nodes = nodes[~is_long]
        positions = positions[~is_long]
        while len(nodes):
            sampled_edges[positions] = edges = self._choose(nodes, draws[positions])
            targets = self.target[edges]
            active = np.flatnonzero(targets != _END)
            nodes, positions = targets[active], (positions + targets - nodes)[active]
        edges = sampled_edges[np.flatnonzero(sampled_edges >= 0)].astype(np.int64)
        return _SampledPath(
            edges, np.append(0, np.flatnonzero(self._is_last[edges]) + 1)
        )

    def _walk_alone(self, node: int, draws: np.ndarray) -> np.ndarray:
        """Sample a path to the end of a long chunk by drawing an independent edge for every node up front."""
        sampled_edges = self._choose(np.arange(node, node + len(draws)), draws)
        successors = np.maximum(self.target[sampled_edges] - node, _END).tolist()
        visited = [0]
        while (offset := successors[visited[-1]]) != _END:
            visited.append(offset)
        return sampled_edges[visited]

    def _room(self, node: int) -> int:
        """Return the number of bytes from a node to the end of its chunk."""
        return self._borders[self._borders.searchsorted(node, "right")] - node

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node by transition probability, trying the longest piece first."""
        edges = self.first_edge[nodes + 1] - 1
        draws = draws - self.chance[edges]
        pending = np.flatnonzero(draws >= 0)
        while len(pending := pending[edges[pending] > self.first_edge[nodes[pending]]]):
            edges[pending] -= 1
            draws[pending] -= self.chance[edges[pending]]
            pending = pending[draws[pending] >= 0]
        return edges

    def _search(
        self, walks: list[_SampledPath], rng: np.random.Generator
    ) -> list[Sample]:
        heap = [_Branch(-rng.gumbel(), _NO_EDGES, ())]
        samples = []
        while heap and len(samples) < len(walks):
            branch = heappop(heap)
            path = self._descend(branch, walks[len(samples)], rng)
            steps = self.log_chance[path]
            for sub_branch in self._branches_off(
                branch, path, steps, rng, len(walks) - len(samples)
            ):
                heappush(heap, sub_branch)
            samples.append((self.piece[path], float(steps.sum())))
        threshold = -heap[0].cost if heap else -math.inf
        return [
            Sample(pieces, log_prob, _log_inclusion_prob(log_prob - threshold))
            for pieces, log_prob in samples
        ]

    def _descend(
        self, branch: _Branch, walk: _SampledPath, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a branch's best path, which has the same distribution as a random path from that branch."""
        new_edges = []
        candidates = self._untried(branch.tried)
        while candidates:
            new_edges.append(
                candidates[
                    np.argmax(
                        self.log_chance[candidates] + rng.gumbel(size=len(candidates))
                    )
                ]
            )
            node = self.target[new_edges[-1]]
            if len(new_edges) == _LONG_CHUNK and node != _END:
                new_edges.extend(
                    self._walk_alone(node, rng.random(self._room(node))).tolist()
                )
                break
            candidates = (
                [] if node == _END else list(range(*self.first_edge[node : node + 2]))
            )
        prefix = np.concatenate([branch.prefix, np.array(new_edges, np.int64)])
        chunks_done = np.count_nonzero(self._is_last[prefix])
        return np.concatenate(
            [prefix, walk.edges[walk.offsets[chunks_done] : walk.offsets[-1]]]
        )

    def _branches_off(
        self,
        branch: _Branch,
        path: np.ndarray,
        steps: np.ndarray,
        rng: np.random.Generator,
        top_k: int,
    ) -> Iterator[_Branch]:
        """Partition a branch's remaining paths by where they diverge from ``path``.

        Only the ``top_k`` lowest-cost sub-branches are yielded, since the others cannot affect the result.
        """
        start = len(branch.prefix)
        cumulative_cost = np.cumsum(-steps[start:])
        fork_probs = -np.expm1(
            steps[start : start + cumulative_cost.searchsorted(_HORIZON) + 1]
        )
        if branch.tried:
            fork_probs[0] = self.chance[
                self._untried((*branch.tried, path[start]))
            ].sum()
        forks = np.flatnonzero(fork_probs)
        prefix_log_probs = (
            steps[:start].sum() - cumulative_cost[forks] - steps[start + forks]
        )
        costs = (
            np.log(rng.standard_exponential(len(forks)) / fork_probs[forks])
            - prefix_log_probs
        )
        for index in (
            np.argpartition(costs, top_k)[:top_k]
            if len(costs) > top_k
            else range(len(costs))
        ):
            fork = start + forks[index]
            tried = (*(branch.tried if fork == start else ()), int(path[fork]))
            # Truncate the Gumbel variable so that a sub-branch never scores higher than its parent.
            yield _Branch(
                float(np.logaddexp(costs[index], branch.cost)), path[:fork], tried
            )

    def _untried(self, tried: tuple[int, ...]) -> list[int]:
        if not tried:
            return []
        node = self.first_edge.searchsorted(int(tried[0]), "right") - 1
        return [
            edge
            for edge in range(*self.first_edge[node : node + 2])
            if edge not in tried
        ]


def _build_edges(
    model: PieceModel, chunk_bytes: np.ndarray, remaining_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-node edge offsets and the edges' piece ids, shortest first. Unmatched nodes use byte fallback."""
    matches = list(model.matches(chunk_bytes, remaining_bytes))
    degrees = np.zeros(len(chunk_bytes), np.int64)
    for nodes, _ in matches:
        degrees[nodes] += 1
    first_edge = sizes_to_offsets(np.maximum(degrees, 1))
    edge_pieces = np.empty(first_edge[-1], np.int32)
    next_slot = first_edge[:-1].copy()
    edge_pieces[next_slot] = model.byte_ids[chunk_bytes]
    for nodes, piece_ids in matches:
        edge_pieces[next_slot[nodes]] = piece_ids
        next_slot[nodes] += 1
    return first_edge, edge_pieces


def _log_inclusion_prob(margin: float) -> float:
    """Return the log probability that a Gumbel variable with location ``margin`` is positive."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
