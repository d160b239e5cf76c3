import math
import time
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from closebook.llm import queries
from closebook.llm.pieces import codec, lattice
from closebook.llm.pieces.lattice import Lattice
from closebook.llm.pieces.model import PieceModel
from closebook.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import make_edge_case_documents, make_documents_df, sorted_rows

TOY_PIECES = {
    b"a": 0.2,
    b"b": 0.25,
    b"ab": 0.1,
    b"ba": 0.05,
    b"aba": 0.01,
    b" ": 0.2,
    b" a": 0.1,
}
TOY_MODEL = PieceModel(
    spellings=[*TOY_PIECES, *(bytes([byte]) for byte in range(256))],
    log_probs=np.log([*TOY_PIECES.values(), *[0.001] * 256]),
    ordinary_ids=list(range(len(TOY_PIECES))),
    byte_ids=np.arange(256) + len(TOY_PIECES),
)


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(params=["side by side", "as long chunks"])
def either_way(request, monkeypatch):
    if request.param == "as long chunks":
        monkeypatch.setattr(lattice, "_LONG_CHUNK", 1)
        monkeypatch.setattr(lattice, "_NODES_AT_ONCE", 2)


def compute_segmentation_probs(text: bytes, alpha: float = 1.0) -> dict[tuple, float]:
    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for piece_id, piece_bytes in enumerate(TOY_PIECES):
            if suffix.startswith(piece_bytes):
                yield from (
                    (piece_id, *tail)
                    for tail in iter_segmentations(suffix[len(piece_bytes) :])
                )

    weights = {
        path: math.exp(alpha * TOY_MODEL.log_probs[list(path)].sum())
        for path in iter_segmentations(text)
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def sample_segmentations(
    text: str, n_samples: int, n_trials: int = 1, alpha: float = 1.0
):
    rngs = [np.random.default_rng(seed) for seed in range(n_trials)]
    return list(
        Lattice(TOY_MODEL, pa.array([text] * n_trials), alpha).sample(rngs, n_samples)
    )


@pytest.mark.parametrize("alpha", [0.0, 0.5, 2.0])
def test_oversized_sample_returns_each_segmentation_once_with_inclusion_probability_one(
    either_way, alpha
):
    expected = compute_segmentation_probs(b"ababa ab aba", alpha)
    [samples] = sample_segmentations("ababa ab aba", len(expected) + 3, alpha=alpha)
    assert len(samples) == len(expected)
    assert {
        tuple(sample.piece_ids): math.exp(sample.log_prob) for sample in samples
    } == pytest.approx(expected)
    assert all(sample.log_inclusion == 0 for sample in samples)


def test_samples_without_replacement_with_unbiased_weights(either_way):
    probs = compute_segmentation_probs(b"aba a")
    n_trials = 6000
    trials = sample_segmentations("aba a", 3, n_trials)
    observed = Counter(
        tuple(tuple(sample.piece_ids) for sample in samples) for samples in trials
    )
    chi_squared = 0.0
    for first, second, third in permutations(probs, 3):
        p1 = probs[first]
        p2 = probs[second]
        p3 = probs[third]
        expected = n_trials * p1 * p2 / (1 - p1) * p3 / (1 - p1 - p2)
        chi_squared += (observed[first, second, third] - expected) ** 2 / expected
    degrees_of_freedom = math.perm(len(probs), 3) - 1
    assert chi_squared < degrees_of_freedom + 4 * math.sqrt(2 * degrees_of_freedom)

    estimates = Counter()
    for sample in (sample for samples in trials for sample in samples):
        estimates[tuple(sample.piece_ids)] += (
            math.exp(sample.log_prob - sample.log_inclusion) / n_trials
        )
    assert dict(estimates) == pytest.approx(probs, abs=0.015)


@pytest.mark.parametrize("letters", ["a", "ACGT"])
def test_segments_megabyte_without_whitespace_within_time_limit(model, letters):
    rng = np.random.default_rng(0)
    text = "".join(rng.choice(list(letters), 10**6))
    start_time = time.thread_time()
    [samples] = Lattice(model, pa.array([text]), codec.ALPHA).sample([rng], 2)
    assert time.thread_time() - start_time < 15
    assert (
        model.spell(pa.array([sample.piece_ids for sample in samples])).to_pylist()
        == [text.encode()] * 2
    )
    assert not np.array_equal(samples[0].piece_ids, samples[1].piece_ids)


def test_edge_case_rows_round_trip_through_codec_and_sentencepiece(spark, model):
    rows = [*make_edge_case_documents(), (1, "a rather long text " * 80_000)]
    encoded_df = codec.encode(make_documents_df(spark, rows), model, samples=3)
    decoded_rows = codec.decode(encoded_df, model).collect()
    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert {(row.doc_id, row.text) for row in decoded_rows} == {
        (doc_id, text or "") for doc_id, text in rows
    }
    assert all(
        row.round_trips and reference_tokenizer.decode(row.piece_ids) in (row.text, [])
        for row in decoded_rows
    )
    # The whitespace-only text has just two segmentations: its two leading spaces encode as one piece or two.
    assert len(decoded_rows) == sum(
        1 if not text else 2 if text.isspace() else 3 for _, text in rows
    )


def test_sampling_depends_on_seed_and_doc_id_but_not_partitioning(spark, model):
    rows = [
        (n, "the same sentence stands in every document of this table")
        for n in range(20)
    ]
    single_partition_df, multi_partition_df = (
        codec.encode(make_documents_df(spark, rows, n_partitions), model)
        for n_partitions in (1, 5)
    )
    assert sorted_rows(single_partition_df) == sorted_rows(multi_partition_df)
    assert len({tuple(row.piece_ids) for row in single_partition_df.collect()}) > 5
    assert sorted_rows(
        codec.encode(make_documents_df(spark, rows), model, seed=1)
    ) != sorted_rows(single_partition_df)


def test_sample_documents_get_distinct_segmentations(spark, sample):
    result_df = queries.sampled_segmentations(spark, sample)
    summary_df = result_df.selectExpr(
        "count(DISTINCT doc_id)",
        "count(*) = count(DISTINCT doc_id, piece_ids)",
        "bool_and(round_trips AND log_prob <= 0 AND log_inclusion <= 0 AND size(piece_ids) = n_pieces)",
    )
    assert tuple(summary_df.first()) == (
        queries.read(spark, sample, "documents").count(),
        True,
        True,
    )


def test_decode_handles_nulls_control_pieces_and_invalid_utf8(spark, model):
    lead_byte_id = int(model.byte_ids[0xC3])
    letter_id = int(model.byte_ids[ord("a")])
    encoded_df = spark.createDataFrame(
        [(None,), ([1, None, letter_id, 2],), ([lead_byte_id],)], "piece_ids array<int>"
    )
    assert [row.text for row in codec.decode(encoded_df, model).collect()] == [
        "",
        "a",
        "�",
    ]


def test_empty_table(spark, model):
    assert codec.encode(make_documents_df(spark, []), model).count() == 0
