import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebook.llm import queries
from closebook.llm.sequences.configurations import solve_configuration_lp
from closebook.llm.sequences.placement import assemble_sequences, place_pieces
from closebook.llm.sequences.planning import (
    PackingConfig,
    best_fit,
    plan_packing,
    round_up_in_groups,
)
from closebook.llm.sequences.tokens import CachingEncoder, tokenize_and_split
from closebook.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import (
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    sorted_rows,
    table,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "a",
    "Word",
    "'s",
    "'",
    "1",
    "é",
    "\xa0",
    " ",
    "🙂",
    "<|endoftext|>",
    "<|",
    ".",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(path):
    return CachingEncoder.from_file(path)


def reference_chunks(path, docs, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, np.array(
                token_ids[start:stop], "<u4"
            ).tobytes()


def best_fit_remaining_capacities(lengths, capacity):
    remaining = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining, length)
        insort(
            remaining,
            (remaining.pop(index) if index < len(remaining) else capacity) - length,
        )
    return remaining


def count_gapless_sequences(placed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(placed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return len(sequences)


def count_planned_sequences(histogram, config):
    patterns = plan_packing(histogram, config)
    planned_counts = np.zeros_like(histogram)
    for pattern in patterns:
        assert 0 < pattern.tokens <= config.capacity and pattern.sequences > 0
        for length, count in pattern.pieces.items():
            planned_counts[length] += pattern.sequences * count
    assert planned_counts.tolist() == histogram.tolist()
    assert len(patterns) <= 4 * config.capacity + config.groups
    return sum(pattern.sequences for pattern in patterns)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_groups_have_equal_cardinality_and_round_up():
    sizes, demands = round_up_in_groups(
        np.bincount([1, 2, 3, 4, 4, 5, 6, 7, 9, 9, 9, 9, 9, 9]), shortest=3, groups=4
    )
    assert dict(zip(sizes, demands, strict=True)) == {4: 3, 7: 3, 9: 6}


@pytest.mark.parametrize("seed", range(12))
def test_configuration_lp_matches_brute_force_optimum(seed):
    rng, capacity = random.Random(seed), 20
    sizes = np.array(sorted(rng.sample(range(4, 15), 3)))
    demands = np.array(rng.choices([7, 7, 30], k=3))
    feasible_configurations = [
        counts
        for counts in product(range(6), repeat=3)
        if 0 < counts @ sizes <= capacity
    ]
    bases = (np.array(basis) for basis in combinations(feasible_configurations, 3))
    solutions = (
        np.linalg.solve(basis.T, demands)
        for basis in bases
        if abs(np.linalg.det(basis)) > 0.5
    )
    configurations, usage_counts = solve_configuration_lp(sizes, demands, capacity)
    assert (
        usage_counts @ configurations == pytest.approx(demands)
        and (configurations @ sizes <= capacity).all()
    )
    assert usage_counts.sum() == pytest.approx(
        min(solution.sum() for solution in solutions if (solution > -1e-9).all())
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 24)), st.integers(1, 8), st.sampled_from([0, 0.2, 0.99]))
def test_plan_covers_all_pieces_and_batched_best_fit_matches_reference(
    lengths, groups, small_share
):
    histogram = np.bincount(np.array(lengths, int), minlength=25)
    assert count_planned_sequences(
        histogram, PackingConfig(24, groups, small_share)
    ) <= len(lengths)
    remaining = [
        24 - pattern.tokens
        for pattern in best_fit([], histogram, 24)
        for _ in range(pattern.sequences)
    ]
    assert remaining == best_fit_remaining_capacities(lengths, 24)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    lengths = list(Counter({51: 600, 27: 600, 26: 600, 23: 1200}).elements())
    assert len(best_fit_remaining_capacities(lengths, 100)) == 1100
    assert (
        count_planned_sequences(
            np.bincount(lengths, minlength=101), PackingConfig(100, groups=10)
        )
        == 900
    )


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * 10**7
    assert (
        count_planned_sequences(histogram, PackingConfig())
        <= 1.001 * lengths.sum() * 10**7 / 2048
    )


def test_edge_case_documents_round_trip_through_assembled_sequences(
    spark, path, like_a_cluster
):
    rows = [
        *make_edge_case_documents(),
        (1, generate_text(random.Random(0), 100_000)),
        (2, "a " * 30 + "a"),
        (3, "a " * 31 + "a"),
    ]
    expected = list(reference_chunks(path, rows, 32))
    pieces_df = tokenize_and_split(make_documents_df(spark, rows), path, 32, end_id=0)
    placed_df = place_pieces(
        pieces_df.selectExpr("*", "'x' AS rank", "'x' AS row", "'x' AS offset"),
        PackingConfig(32),
    )
    placed_rows = placed_df.collect()
    assert sorted_rows(row[:7] for row in placed_rows) == sorted_rows(
        (*piece, "x", "x") for piece in expected
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(placed_df).collect()
    }
    assert count_gapless_sequences(placed_rows, 32) == len(sequences)
    for row in placed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :][: 4 * row.length] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_tie_breaking_is_independent_of_partitioning(spark, like_a_cluster):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 3 * 4 + 2 AS length"
    )
    assert sorted_rows(place_pieces(pieces_df, PackingConfig(16))) == sorted_rows(
        place_pieces(pieces_df.repartition(7), PackingConfig(16))
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = table(
        spark, [(1, 0, length)], doc_id=pa.int64(), piece=pa.int32(), length=pa.int64()
    )
    with pytest.raises(ValueError, match="between 1 and 16"):
        place_pieces(pieces_df, PackingConfig(16))


def test_empty_table(spark, path):
    assert (
        assemble_sequences(
            place_pieces(
                tokenize_and_split(make_documents_df(spark, []), path, 2048, end_id=0)
            )
        ).count()
        == 0
    )
