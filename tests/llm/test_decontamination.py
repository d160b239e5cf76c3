import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex

from closebook.llm import decontamination, queries
from closebook.llm.bloom import BloomFilter
from closebook.llm.decontamination import drop_leaks, find_leaks, flag_leaks
from tests.llm.samples import (
    split_ascii_words,
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    sorted_rows,
    table,
)


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force_overlaps(docs, items):
    @cache
    def tokenize(text):
        return split_ascii_words(
            regex.sub(r"[^\p{L}\p{M}\p{N} \t-\r]", "", (text or "").lower())
        )

    @cache
    def get_shingles(text, width):
        words = tokenize(text)
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    shingled_items = [
        (item_id, get_shingles(text, n), n)
        for item_id, text in items
        if (n := min(len(tokenize(text)), 5))
    ]
    return sorted_rows(
        {
            (doc_id, item_id, containment)
            for doc_id, text in docs
            for item_id, item_shingles, width in shingled_items
            if (
                containment := len(item_shingles & get_shingles(text, width))
                / len(item_shingles)
            )
            >= 0.8
        }
    )


def test_full_truncated_split_and_reformatted_leaks_match_brute_force(
    spark, like_a_cluster
):
    rng = random.Random(0)
    items = [
        (n, generate_text(rng, size, 10**6))
        for n, size in enumerate([2, 5, 6, 9, 14, 20, 37, 59, 150, 700])
    ]
    texts = [generate_text(rng, 300) for _ in range(30)]
    for _, item in items:
        words = item.split()
        truncated = [
            " ".join(words[: 4 + round(fraction * (len(words) - 4))])
            for fraction in (0.5, 0.78, 0.8, 0.83)
        ]
        midpoint = len(words) // 2
        split_item = " ".join(
            [*words[midpoint:], generate_text(rng, 500), *words[: midpoint + 4]]
        )
        for passage in [
            item,
            item.upper().replace(" ", ",\n— "),
            split_item,
            *truncated,
        ]:
            texts += [
                passage,
                f"{generate_text(rng, rng.randrange(3000))} {passage} {generate_text(rng, rng.randrange(9))}",
            ]
    docs = [
        *enumerate(texts),
        *make_edge_case_documents(),
        (None, items[5][1]),
        (0, items[6][1]),
    ]
    items += [
        (50, None),
        (51, "?!"),
        (None, items[4][1]),
        items[4],
        (52, "A row, that comes twice."),
    ]
    expected = brute_force_overlaps(docs, items)
    assert len(expected) > 60
    assert (
        sorted_rows(
            find_leaks(make_documents_df(spark, docs), make_benchmark_df(spark, items))
        )
        == expected
    )


def test_finds_items_shorter_than_shingle_width_in_longer_documents(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [(1, "g"), (2, "A, b!"), (3, "c d e"), (4, "d e f g"), (5, "b a"), (6, "g x")],
    )
    docs_df = make_documents_df(
        spark, [(1, "a b c d e f g"), (2, "x c d e"), (3, "c d")], partitions=1
    )
    assert sorted_rows(find_leaks(docs_df, benchmark_df)) == [
        (1, 1, 1.0),
        (1, 2, 1.0),
        (1, 3, 1.0),
        (1, 4, 1.0),
        (2, 3, 1.0),
    ]


def test_sample_matches_brute_force(spark, sample):
    docs = queries.read(spark, sample, "documents")["doc_id", "text"].collect()
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in brute_force_overlaps(
            docs, queries.read(spark, sample, "benchmark").collect()
        )
    }
    flags_df = queries.benchmark_leaks(spark, sample)["doc_id", "contaminated"]
    assert contaminated_ids
    assert sorted_rows(flags_df) == sorted_rows(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in docs
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "one two three four five")]), (make_edge_case_documents(), [])],
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, docs, items):
    docs = make_documents_df(spark, docs)
    items = make_benchmark_df(spark, items)
    assert sorted_rows(drop_leaks(docs, items)) == sorted_rows(docs)
    assert (
        flag_leaks(docs, items).filter("NOT contaminated AND n_items = 0").count()
        == docs.count()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom_filter = BloomFilter.of(hashes_df.filter("id < 1000"), "hash")
    matched_positions = bloom_filter.positions_of_members(
        hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert matched_positions[:1000].tolist() == list(range(1000))
    assert len(matched_positions) < 1005


def test_finds_all_items_when_document_contains_entire_benchmark(spark, like_a_cluster):
    rng = random.Random(2)
    texts = [generate_text(rng, 40) for _ in range(5000)]
    benchmark_df = make_benchmark_df(spark, list(enumerate(texts)))
    docs_df = make_documents_df(
        spark, [(1, "\n".join(texts)), (2, generate_text(rng, 500))]
    )
    assert sorted_rows(find_leaks(docs_df, benchmark_df)) == sorted_rows(
        (1, item_id, 1.0) for item_id in range(len(texts))
    )


@pytest.mark.parametrize("own_words", [2, 20])
def test_common_phrase_generates_no_extra_candidates(spark, monkeypatch, own_words):
    rng = random.Random(3)
    phrase = "which of the following statements is true"

    def generate_unique_words(count):
        return " ".join(f"w{rng.getrandbits(40)}" for _ in range(count))

    items = [(n, f"{phrase} {generate_unique_words(own_words)}") for n in range(1200)]
    docs = [
        (
            n,
            f"{generate_unique_words(30)} {phrase if n % 100 else items[n][1]} {generate_unique_words(30)}",
        )
        for n in range(1200)
    ]
    candidate_counts = []
    original_containments = decontamination._containments

    def containments_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_containments(candidates, *args)

    monkeypatch.setattr(decontamination, "_containments", containments_spy)
    assert sorted_rows(
        find_leaks(make_documents_df(spark, docs), make_benchmark_df(spark, items))
    ) == brute_force_overlaps(docs, items)
    assert candidate_counts == [12]


def test_best_match_ranks_by_containment_then_id_and_common_items_cause_no_drops(spark):
    passage = "a b c d e f g h"
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, f"{passage} x"),
            (4, passage),
            (3, "b c d e f g"),
            (8, "The"),
            (9, "rare name"),
        ],
    )
    texts = [f"the {passage}"] * 3 + ["the rare name", "only the word", "nothing"]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert sorted_rows(flag_leaks(docs_df, benchmark_df)) == [
        *((n, True, 4, 3, 1.0, True) for n in range(3)),
        (3, True, 2, 8, 1.0, True),
        (4, True, 1, 8, 1.0, False),
        (5, False, 0, None, 0.0, False),
    ]
    assert sorted_rows(drop_leaks(docs_df, benchmark_df).select("doc_id")) == [
        (4,),
        (5,),
    ]
