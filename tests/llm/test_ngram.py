import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from closebook.llm import queries
from closebook.llm.ngram import model, routing
from closebook.llm.ngram.elias_fano import EliasFano
from closebook.llm.ngram.packing import pack, unpack
from closebook.llm.ngram.trie import Trie
from closebook.llm.tasks import map_arrow_batches
from tests.llm.samples import (
    split_ascii_words,
    make_edge_case_documents,
    make_documents_df,
    run_reference_sql,
    generate_text,
    sorted_rows,
)

NUMBERS = st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**50)


def build_reference_kneser_ney(texts, order):
    """Build a dictionary-based modified Kneser-Ney scorer that returns a text's log10 probability."""

    def get_ngrams(text):
        tokens = [""] * (order - 1) + split_ascii_words(text, lower=True) + [""]
        return [
            tuple(tokens[start : start + order])
            for start in range(len(tokens) - order + 1)
        ]

    counts = {order: Counter(ngram for text in texts for ngram in get_ngrams(text))}
    for length in range(order - 1, 1, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    unigram_counts = Counter(ngram[-1] for ngram in counts[order].elements())
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values()) + Counter(range(1, 5))
        ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimates = {
            k: k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
            for k in (1, 2, 3)
        }
        discounts[length] = {0: 0} | {
            k: min(max(value, 0.1 * k), 0.98 * k) for k, value in estimates.items()
        }
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (unigram_counts[ngram[0]] + 1) / (
                unigram_counts.total() + len(unigram_counts) + 1
            )
        if not (successor_counts := counts_by_context[ngram[:-1]]):
            return compute_probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        backoff_mass = sum(
            discount[min(successor_count, 3)] for successor_count in successor_counts
        )
        return (
            count
            - discount[min(count, 3)]
            + backoff_mass * compute_probability(ngram[1:])
        ) / sum(successor_counts)

    return lambda text: sum(
        math.log10(compute_probability(ngram)) for ngram in get_ngrams(text)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(NUMBERS, min_size=1, max_size=300), st.lists(NUMBERS))
def test_elias_fano_round_trip_and_successor_lookup(values, extra_targets):
    values = np.sort(values)
    sequence = EliasFano.encode(values)
    targets = np.array([*values, *(values + 1), *extra_targets])
    positions, is_exact_match = sequence.successor(targets)
    assert np.array_equal(sequence[np.arange(len(sequence))], values)
    assert np.array_equal(positions, np.searchsorted(values, targets))
    assert np.array_equal(is_exact_match, np.isin(targets, values))


def test_elias_fano_is_compact():
    sequence = EliasFano.encode(
        np.sort(np.random.default_rng(0).integers(0, 1000 * 2**10, 1000))
    )
    assert 8 * (len(sequence.lows) + len(sequence.highs)) / 1000 < 10 + 2.3


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS))
def test_packing_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize(("addresses", "hops"), [(30, 1), (27_000, 3)])
def test_router_delivers_every_column_with_bounded_fan_out(spark, addresses, hops):
    router = routing.Router(addresses, fan_out=30)
    values = np.arange(-1000, 1000) * 7919
    packets = router.send(values % addresses, [values, abs(values)])
    assert len(router.spans) == hops and len(packets["address"]) == 30
    packets_df = map_arrow_batches(
        spark.range(2, numPartitions=2),
        lambda batches: (packets for _ in batches),
        routing.PACKET_SCHEMA,
    )
    batches = (
        routing.repartition_by_address(router.relay(packets_df)).toArrow().to_batches()
    )
    received = [
        (address, *column)
        for address, tables in routing.receive(batches)
        for table in tables
        for column in table.T
    ]
    assert sorted(received) == sorted(
        (value % addresses, value, abs(value)) for value in [*values] * 2
    )


def test_saved_trie_loads_zero_copy_and_is_normalized_for_every_context(tmp_path):
    def uniform_probs(ids):
        return np.full(len(ids), 1 / 12)

    ngrams = np.random.default_rng(0).zipf(1.6, (3, 3000)) % 10
    Trie.estimate(ngrams, np.ones(3000, np.int64), uniform_probs).save(
        f"{tmp_path}/shard"
    )
    trie = Trie.open(f"{tmp_path}/shard")
    assert not trie.successors[-1].words.lows.flags.owndata
    scores = trie.log_probabilities(
        np.array(list(product(range(12), repeat=3))).T, uniform_probs
    )
    assert (10 ** scores.reshape(12, -1)).sum(axis=0) == pytest.approx(1, abs=0.02)


@pytest.mark.parametrize("order", [2, 4])
def test_saved_model_scores_match_reference(spark, tmp_path, order):
    rng = random.Random(order)
    train_rows = [
        *((n, generate_text(rng, rng.randrange(60), 40)) for n in range(150)),
        *make_edge_case_documents(),
    ]
    eval_rows = [
        *train_rows,
        *((n, generate_text(rng, 30, 60).upper()) for n in range(200, 230)),
    ]
    model.train(
        make_documents_df(spark, train_rows),
        f"{tmp_path}/model",
        model.Layout(order, block_bytes=2000),
    )
    result_df = model.score(
        make_documents_df(spark, eval_rows),
        model.NgramModel.load(spark, f"{tmp_path}/model"),
    )
    reference_scorer = build_reference_kneser_ney(
        [text for _, text in train_rows], order
    )
    expected = sorted_rows(
        (doc_id, len(split_ascii_words(text)) + 1, reference_scorer(text))
        for doc_id, text in eval_rows
    )
    for actual, (doc_id, n_tokens, score) in zip(
        sorted_rows(result_df["doc_id", "n_tokens", "score"]), expected, strict=True
    ):
        assert actual == (
            doc_id,
            n_tokens,
            pytest.approx(score, abs=0.012 * math.sqrt(n_tokens)),
        )


def test_hot_word_is_split_across_shards_and_probabilities_sum_to_one(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(40)]
    texts = [
        " ".join(rng.choices(vocabulary, [20] + [1] * 39, k=rng.randrange(1, 40)))
        for _ in range(200)
    ]
    trained_model = model.train(
        make_documents_df(spark, enumerate(texts)),
        str(tmp_path / "model"),
        model.Layout(shard_tokens=300),
    )
    tries = [
        Trie.open(trained_model.shard_file(shard))
        for shard in range(trained_model.shard_count)
    ]
    zero = np.zeros(1, np.int64)
    hot_word_tries = [
        trie for trie in tries if trie.contexts[0].find(zero, zero)[0] >= 0
    ]
    assert len(hot_word_tries) >= 4
    ids = range(trained_model.frequencies.n_words + 1)
    for trie in hot_word_tries:
        scores = trie.log_probabilities(
            np.array(list(product(ids, [0], ids))).T,
            trained_model.frequencies.probability,
        )
        assert (10 ** scores.reshape(len(ids), -1)).sum(axis=0) == pytest.approx(
            1, abs=0.02
        )
    gain = (
        model.score(make_documents_df(spark, enumerate(texts)), trained_model)
        .selectExpr("sum(score - base_score)")
        .first()[0]
    )
    assert gain > 0


@pytest.mark.parametrize(
    ("order", "shard_tokens", "fan_out"),
    [(2, 150, 8), (3, 150, 4), (4, 150, 8), (3, 1500, 512)],
)
def test_sharded_model_scores_match_reference(
    spark, tmp_path, like_a_cluster, order, shard_tokens, fan_out
):
    rng = random.Random(order)
    train_texts = [generate_text(rng, rng.randrange(60), 40) for _ in range(200)]
    eval_texts = [*train_texts, *(generate_text(rng, 30, 60) for _ in range(60))]
    layout = model.Layout(order, shard_tokens, block_bytes=2000, fan_out=fan_out)
    trained_model = model.train(
        make_documents_df(spark, enumerate(train_texts)), f"{tmp_path}/model", layout
    )
    assert trained_model.shard_count > 3
    result_df = model.score(
        make_documents_df(spark, enumerate(eval_texts)),
        model.NgramModel.load(spark, f"{tmp_path}/model"),
    )
    reference_scorer = build_reference_kneser_ney(train_texts, order)
    for (_, n_tokens, score), text in zip(
        sorted_rows(result_df["doc_id", "n_tokens", "score"]), eval_texts, strict=True
    ):
        assert score == pytest.approx(
            reference_scorer(text), abs=0.012 * math.sqrt(n_tokens)
        )


def test_skewed_bigram_is_split_across_shards_and_scores_match_reference(
    spark, tmp_path
):
    rng = random.Random(5)
    train_texts = [
        " ".join(f"of the {generate_text(rng, 1, 10**5)}" for _ in range(20))
        for _ in range(100)
    ]
    eval_texts = [
        *train_texts[:30],
        *(f"of the {generate_text(rng, 2, 10**6)} of the" for _ in range(30)),
    ]
    model.train(
        make_documents_df(spark, enumerate(train_texts)),
        f"{tmp_path}/model",
        model.Layout(shard_tokens=200),
    )
    trained_model = model.NgramModel.load(spark, f"{tmp_path}/model")
    assert len(trained_model.split_pairs.keys) == 1
    assert (
        spark.read.parquet(f"{tmp_path}/model/sizes")
        .selectExpr("max(n_grams)")
        .first()[0]
        < 600
    )
    result_df = model.score(
        make_documents_df(spark, enumerate(eval_texts)), trained_model
    )
    reference_scorer = build_reference_kneser_ney(train_texts, 3)
    for (_, n_tokens, score), text in zip(
        sorted_rows(result_df["doc_id", "n_tokens", "score"]), eval_texts, strict=True
    ):
        assert score == pytest.approx(
            reference_scorer(text), abs=0.012 * math.sqrt(n_tokens)
        )


def test_sample_matches_reference_sql_and_held_out_scores_beat_unigram_baseline(
    spark, sample
):
    result_df = queries.language_model_scores(spark, sample)
    for actual, expected in zip(
        sorted_rows(result_df.drop("score")),
        run_reference_sql("unigram_scores", sample),
        strict=True,
    ):
        assert actual == (*expected[:-1], pytest.approx(expected[-1]))
    assert (
        result_df.filter("held_out")
        .selectExpr("avg(int(score > base_score))")
        .first()[0]
        > 0.9
    )


def test_empty_training_set(spark, tmp_path):
    assert (
        model.train_and_score(
            make_documents_df(spark, []), lit(False), f"{tmp_path}/empty"
        ).count()
        == 0
    )
    result_df = model.train_and_score(
        make_documents_df(spark, [(1, "a b")]), lit(True), f"{tmp_path}/held-out"
    )
    assert sorted_rows(
        result_df["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    ) == [(3, 0, 0, 0.0, 0.0)]


def test_long_text_is_not_truncated_in_training_or_scoring(spark, tmp_path):
    prefix = "one two three " * 700_000
    docs_df = make_documents_df(
        spark, [(1, prefix + "the end"), (2, prefix + "end the")]
    )
    result_df = model.train_and_score(docs_df, expr("doc_id = 2"), f"{tmp_path}/model")
    train_row, held_out_row = sorted_rows(
        result_df["doc_id", "n_tokens", "n_known", "score"]
    )
    assert train_row[1:3] == held_out_row[1:3] == (2_100_003, 2_100_003)
    assert train_row[3] > held_out_row[3] + 5
