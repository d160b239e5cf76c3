"""Connect 64-bit fingerprints within a small Hamming distance, using a grid range join on their popcounts.

Each fingerprint is split into segments, whose popcounts are the coordinates of a point. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on the fingerprints' Hamming distance.

The axes are partitioned across ``max_distance // 2 + 1`` grids of unit cells, so points within ``max_distance`` are
at most one step apart in at least one grid. In every grid, a point is *indexed* in its own cell, and *probes* that
cell and the next one along each axis. Indexed points (``residents``) are compared with probes (``visitors``), first by
the lower bound, then exactly. With billions of points this yields too many false positives, so a larger set of
overlapping grids with finer cells is used instead.

A point is also stored in 64 bits, with each popcount unary-encoded in its segment. The Manhattan distance is then the
number of bits in which two points differ.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, xxhash64

from closebook.llm.arrays import sizes_to_offsets, batch_slices, concat_ranges
from closebook.llm.tasks import Columns, map_arrow_batches
from closebook.plans.joins import skew_join
from closebook.plans.staging import stage

# At distance 3, about 1 in 7 million unrelated fingerprint pairs shares a cell, versus 1 in 32,000 with 4 bits.
SEGMENT_BITS = 2
TILE_POINTS = 1024

_PAIRS_PER_BATCH = 1 << 20
_PROBES_PER_TASK = 1 << 20
# Shuffling one probe costs about as much as this many comparisons.
_PROBE_COST = 100
_MAX_GRIDS = 64

Grids = list[Sequence[int]]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = SEGMENT_BITS,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return enough edges (``a``, ``b``) between distinct ``fingerprint`` values to connect all near-duplicates.

    Every edge has a Hamming distance of at most ``max_distance``. Skewed cells are split into tiles of about
    ``tile_points`` indexed points and probes, which separate tasks compare. Each batch of matches is reduced to a
    spanning forest, so the output does not grow quadratically with cluster size.
    """
    if (
        segment_bits not in (2, 4, 8, 16)
        or not 0 <= max_distance // 2 < 64 // segment_bits
    ):
        raise ValueError(
            f"Segments of {segment_bits} bits cannot serve a distance of {max_distance}"
        )
    points = stage(
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("point", expr(embedding(segment_bits)))
    )
    num_points = points.count()
    grids = choose_grids(num_points, max_distance, segment_bits)
    # Repartition explicitly: Spark would size these tasks by the points, which explode into many more probes.
    num_partitions = max(
        num_points * sum(map(len, grids)) // _PROBES_PER_TASK,
        points.sparkSession.sparkContext.defaultParallelism,
    )
    tiles = _build_tiles(
        _generate_probes(
            points.repartition(num_partitions, "fingerprint"), grids, segment_bits
        ),
        tile_points,
    )
    return map_arrow_batches(
        tiles, partial(_compare_tiles, max_distance=max_distance), "a bigint, b bigint"
    )


def choose_grids(num_points: int, max_distance: int, segment_bits: int) -> Grids:
    """Return the axes of each grid in the cheapest scheme for ``num_points``. Every scheme finds all matches.

    Finer schemes assign the axes to groups round-robin, with one grid for each way to omit ``max_distance - 1`` groups.
    """
    axes = range(64 // segment_bits)
    num_omitted = max(max_distance - 1, 0)
    schemes = [
        [axes[grid :: max_distance // 2 + 1] for grid in range(max_distance // 2 + 1)]
    ]
    for num_groups in range(num_omitted + 1, len(axes) + 1):
        if comb(num_groups, num_omitted) <= _MAX_GRIDS:
            omissions = combinations(range(num_groups), num_omitted)
            schemes.append(
                [
                    [axis for axis in axes if axis % num_groups not in omitted]
                    for omitted in omissions
                ]
            )
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(grids: Grids) -> float:
        return sum(
            (len(grid) + 1) * (_PROBE_COST + num_points * collision_prob ** len(grid))
            for grid in grids
        )

    return min(schemes, key=estimate_cost)


def embedding(segment_bits: int) -> str:
    """Return a SQL expression that maps ``fingerprint`` to its point by unary-encoding each segment's popcount."""
    mask = (1 << segment_bits) - 1
    return " | ".join(
        f"shiftleft(shiftleft(1L, bit_count(shiftright(fingerprint, {shift}) & {mask})) - 1, {shift})"
        for shift in range(0, 64, segment_bits)
    )


def _generate_probes(points: DataFrame, grids: Grids, segment_bits: int) -> DataFrame:
    """Explode each point into one row per probed ``grid`` and ``cell``. ``resides`` marks the point's own cell."""
    mask = (1 << segment_bits) - 1
    probes = []
    for grid, axes in enumerate(grids):
        shifts = [axis * segment_bits for axis in axes]
        base_cell = f"(point & ({' | '.join(f'shiftleft({mask}L, {shift})' for shift in shifts)}))"
        probes.append(f"struct({grid} AS grid, {base_cell} AS cell, true AS resides)")
        for shift in shifts:
            coordinate = f"(shiftright(point, {shift}) & {mask})"
            next_cell = f"IF({coordinate} < {mask}, {base_cell} | shiftleft({coordinate} + 1, {shift}), NULL)"
            probes.append(
                f"struct({grid} AS grid, {next_cell} AS cell, false AS resides)"
            )
    return points.selectExpr(
        "fingerprint", "point", f"inline(array({', '.join(probes)}))"
    ).filter("cell IS NOT NULL")


def _build_tiles(probes: DataFrame, tile_points: int) -> DataFrame:
    """Return each tile's ``residents`` and ``visitors``, skipping cells that have no candidate pairs."""
    cell_dims = (
        probes.groupBy("grid", "cell")
        .agg(count_if("resides").alias("residents"), count("*").alias("visitors"))
        .filter("residents > 0 AND visitors > 1")
        .selectExpr(
            "grid",
            "cell",
            f"ceil(residents / {tile_points}) AS height",
            f"ceil(visitors / {tile_points}) AS width",
        )
    )
    # Replicate indexed points across a row of the cell's tiles and probes down a column, so each pair shares one tile.
    tile_assignments = """inline(concat(
        transform(sequence(0, height - 1), y -> struct(y AS y, pmod(lot, width) AS x, false AS as_resident)),
        IF(resides,
            transform(sequence(0, width - 1), x -> struct(pmod(lot, height) AS y, x AS x, true AS as_resident)),
            array())))"""
    # Force a sort-merge join: Spark estimates no more probes than points, and would collect and broadcast them.
    salted = skew_join(probes, cell_dims.hint("merge"), ["grid", "cell"]).withColumn(
        "lot", xxhash64("fingerprint")
    )
    return (
        salted.selectExpr(
            "grid", "cell", "struct(fingerprint, point) AS member", tile_assignments
        )
        .groupBy("grid", "cell", "y", "x")
        .agg(
            expr("collect_list(member) FILTER (WHERE as_resident) AS residents"),
            expr("collect_list(member) FILTER (WHERE NOT as_resident) AS visitors"),
        )
        .select("residents", "visitors")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for batch in batches:
        indexed_counts, indexed_fingerprints, indexed_points = _unpack_members(
            batch["residents"]
        )
        probe_counts, probe_fingerprints, probe_points = _unpack_members(
            batch["visitors"]
        )
        probe_starts = np.repeat(sizes_to_offsets(probe_counts)[:-1], indexed_counts)
        pair_counts = np.repeat(probe_counts, indexed_counts)
        for chunk in batch_slices(pair_counts, _PAIRS_PER_BATCH):
            indexed_rows = np.repeat(
                np.arange(chunk.start, chunk.stop), pair_counts[chunk]
            )
            probe_rows = concat_ranges(probe_starts[chunk], pair_counts[chunk])
            in_range = (
                np.bitwise_count(
                    indexed_points[indexed_rows] ^ probe_points[probe_rows]
                )
                <= max_distance
            )
            a = indexed_fingerprints[indexed_rows[in_range]]
            b = probe_fingerprints[probe_rows[in_range]]
            is_match = (np.bitwise_count(a ^ b) <= max_distance) & (a != b)
            a, b = _spanning_forest(a[is_match], b[is_match])
            yield {"a": a.view(np.int64), "b": b.view(np.int64)}


def _unpack_members(members: pa.ListArray) -> tuple[np.ndarray, ...]:
    fields = (field.to_numpy().view(np.uint64) for field in members.flatten().flatten())
    return members.value_lengths().to_numpy().astype(np.int64), *fields


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a spanning forest with union-find, repeatedly attaching each root to a lower-numbered one."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    in_forest = np.zeros(len(a), bool)
    while len(cross_edges := np.flatnonzero(root[endpoints[0]] != root[endpoints[1]])):
        edge_roots = root[endpoints[:, cross_edges]]
        merged_roots, first_edge = np.unique(edge_roots.max(axis=0), return_index=True)
        root[merged_roots] = edge_roots.min(axis=0)[first_edge]
        in_forest[cross_edges[first_edge]] = True
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    return a[in_forest], b[in_forest]
