import random

import numpy as np
import pytest

from closebook.llm import queries
from closebook.llm.arrays import mix64
from closebook.llm.repeats.recompression import recompress, window_anchors
from closebook.llm.repeats.removal import remove_repeats
from tests.llm.samples import (
    split_ascii_words,
    make_edge_case_documents,
    make_documents_df,
    run_reference_sql,
    generate_text,
    sorted_rows,
)


def brute_force_remove_repeats(rows, width):
    tokenized_docs = [(doc_id, split_ascii_words(text)) for doc_id, text in rows]
    first_doc_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - width + 1):
            first_doc_id_by_window.setdefault(
                tuple(words[start : start + width]), doc_id
            )
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - width + 1 if doc_id is not None else 0):
            if first_doc_id_by_window[tuple(words[start : start + width])] < doc_id:
                removed_positions.update(range(start, start + width))
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )


@pytest.mark.parametrize("alphabet", [1, 2, 3, 10, 1000])
def test_window_anchors_are_independent_of_context(alphabet):
    rng = np.random.default_rng(alphabet)

    def generate_word_hashes(count):
        return mix64(rng.integers(0, alphabet, count).astype(np.uint64))

    for _ in range(60):
        passage = np.tile(generate_word_hashes(rng.choice([3, 7, 120])), 40)[:120]
        expected_anchors = window_anchors(passage, 50)
        for offset in rng.integers(0, 40, 3):
            padded_passage = np.concatenate(
                [
                    generate_word_hashes(offset),
                    passage,
                    generate_word_hashes(rng.integers(40)),
                ]
            )
            assert np.array_equal(
                window_anchors(padded_passage, 50)[
                    offset : offset + len(expected_anchors)
                ],
                expected_anchors,
            )


def test_recompression_shrinks_input_and_anchors_are_sparse_and_mostly_unique():
    word_hashes = mix64(np.random.default_rng(0).zipf(1.2, 50_000).astype(np.uint64))
    assert len(list(recompress(word_hashes))[-1].names) < len(word_hashes) / 5
    anchors = window_anchors(word_hashes, 50)
    run_anchors = anchors[1:][anchors[1:] != anchors[:-1]]
    assert len(run_anchors) < len(word_hashes) / 15
    assert len(set(run_anchors)) > 0.98 * len(run_anchors)


@pytest.mark.parametrize("width", [3, 50])
def test_overlapping_periodic_and_frequent_passages_match_brute_force(
    spark, like_a_cluster, width
):
    rng = random.Random(width)
    source_words = generate_text(rng, 400).split()
    frequent_passage = generate_text(rng, 60)
    passage_factories = [
        lambda: generate_text(rng, rng.randrange(80)),
        lambda: " ".join(
            source_words[
                (start := rng.randrange(300)) : start + rng.choice([49, 50, 51, 100])
            ]
        ),
        lambda: rng.choice(["a ", "a b ", "a a b c d "]) * rng.randrange(70),
        lambda: generate_text(rng, 90, 3),
        lambda: frequent_passage,
    ]
    rows = [
        (n, "\n".join(rng.choice(passage_factories)() for _ in range(3)))
        for n in rng.sample(range(-50, 500), 200)
    ]
    rows += [
        *make_edge_case_documents(),
        rows[0],
        (rows[1][0], frequent_passage),
        (None, frequent_passage),
        (-60, generate_text(rng, 70) * 2),
    ]
    result_df = remove_repeats(make_documents_df(spark, rows), width)
    assert sorted_rows(result_df.drop("removed")) == sorted_rows(
        brute_force_remove_repeats(rows, width)
    )


def test_long_duplicate_passage_is_removed_as_single_span(spark):
    text = generate_text(random.Random(0), 400_000)
    result = (
        remove_repeats(
            make_documents_df(spark, [(1, text), (2, f"new start {text} end")])
        )
        .filter("doc_id = 2")
        .first()
    )
    assert (result.text, result.removed) == ("new start end", [(2, 400_002)])


def test_sample_matches_reference_sql(spark, sample):
    assert sorted_rows(queries.repeated_passages(spark, sample)) == run_reference_sql(
        "repeated_passages", sample
    )


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0
