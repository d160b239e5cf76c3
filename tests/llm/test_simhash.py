import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from closebook.llm import hamming_join, queries, simhash
from closebook.llm.components import connected_components
from closebook.llm.hamming_join import find_spanning_edges
from tests.comparing import get_formatted_plan
from tests.llm.samples import (
    split_ascii_words,
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    sorted_rows,
    table,
)


def reference_fingerprint(text):
    words = split_ascii_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    roots = find_connected_components(distinct, find_pairs_within_distance(distinct, 3))
    canonical_ids = {
        roots[value]: doc_id
        for doc_id, value in reversed(sorted_rows(fingerprints))
        if doc_id is not None
    }
    return sorted_rows(
        (doc_id, value, canonical_ids.get(roots[value]))
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits", "tile_points"), [(3, 2, 16), (3, 8, 1024), (4, 4, 50)]
)
def test_grid_join_preserves_connected_components(
    spark, like_a_cluster, distance, segment_bits, tile_points
):
    rng = random.Random(segment_bits)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    base_points = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    dense_cluster = [
        flip_random_bits(base_points[-1], rng.randrange(6)) for _ in range(400)
    ]
    boundary_points = [
        flip_random_bits(value, distance + rng.choice([-1, 0, 0, 1]))
        for value in base_points
    ]
    fingerprints = set(
        np.array([*base_points, *dense_cluster, *boundary_points], np.uint64)
        .view(np.int64)
        .tolist()
    )
    df = table(spark, zip(fingerprints), fingerprint=pa.int64())
    edges = sorted_rows(find_spanning_edges(df, distance, segment_bits, tile_points))
    expected = find_pairs_within_distance(fingerprints, distance)
    assert set(edges) <= set(expected)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((999, n) for n in range(300, 500)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, [*edges, (7777, 7777)], a=pa.int64(), b=pa.int64())
    )
    assert sorted_rows(components_df) == sorted_rows(
        (node, root) for node, root in expected.items() if node != root
    )


def test_sample_matches_brute_force(spark, sample):
    expected = brute_force_clusters(
        queries.read(spark, sample, "documents")["doc_id", "text"].collect()
    )
    assert sorted_rows(queries.near_duplicates(spark, sample)) == [
        (doc_id, f"{value:016x}", cluster_id) for doc_id, value, cluster_id in expected
    ]


def test_edge_case_documents_and_near_duplicates(spark):
    text = generate_text(random.Random(0), 100_000, 10**6)
    rows = [
        *make_edge_case_documents(),
        (5, text),
        (3, f"{text} more"),
        (None, text.upper()),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = brute_force_clusters(rows)
    actual = simhash.find_near_duplicates(docs_df).collect()
    assert (
        sorted_rows(
            (doc_id, value % 2**64, cluster_id) for doc_id, value, cluster_id in actual
        )
        == expected
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in sorted_rows(deduplicated_df)] == [
        None,
        3,
        9000,
        *range(9003, 9008),
        9100,
        9100,
    ]


def test_empty_table(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_large_inputs_use_finer_grids_without_missing_edges(spark, monkeypatch):
    coarse, fine = (
        hamming_join.choose_grids(num_points, 3, 2) for num_points in (10**8, 10**11)
    )
    assert len(coarse) == 2 and min(map(len, fine)) > 20
    monkeypatch.setattr(hamming_join, "choose_grids", lambda *_: fine)
    rng = random.Random(7)
    pairs = [
        (
            value := rng.getrandbits(63),
            value ^ sum(1 << b for b in rng.sample(range(63), 3)),
        )
        for _ in range(300)
    ]
    edges_df = find_spanning_edges(
        table(spark, zip(sum(pairs, ())), fingerprint=pa.int64()), 3
    )
    assert {frozenset(edge) for edge in edges_df.collect()} == set(
        map(frozenset, pairs)
    )


def test_grid_join_does_not_broadcast_small_inputs(spark):
    edges_df = find_spanning_edges(
        table(spark, zip([0, 1, 2**40 - 1]), fingerprint=pa.int64()), 3
    )
    assert {frozenset(edge) for edge in edges_df.collect()} == {frozenset([0, 1])}
    assert "Broadcast" not in get_formatted_plan(edges_df)
