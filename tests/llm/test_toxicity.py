"""Tests for toxicity scoring. The abusive examples are synthetic and do not target anyone."""

import random

import pyarrow as pa
import pytest

from closebook.llm import queries
from closebook.llm.toxicity import classifier, grammar
from closebook.llm.toxicity.grammar import (
    AIMED,
    BARE_THREAT,
    NEGATED,
    REPORTED,
    STATED_THREAT,
    score_clauses,
)
from closebook.llm.toxicity.lexicon import Lexicon
from closebook.llm.toxicity.transducer import Transducer
from tests.llm.samples import (
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    sorted_rows,
    table,
)


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("A fine day.", 0),
        ("What an idiot", 1),
        ("You are an IDIOT!", AIMED),
        ("Idiot, you", AIMED),
        ("You stupid idiot", 2 * AIMED),
        ("I like you. Idiot", 1),
        ("I like you\nidiot", 1),
        ("You are not an idiot", AIMED * NEGATED),
        ("Not today; you are an idiot", AIMED),
        ("The witness said you are an idiot", AIMED * REPORTED),
        ('The word "idiot" is rude, idiot', REPORTED + 1),
        ("Now you kill the process", 0),
        ("I will kill you", STATED_THREAT * AIMED),
        ("Go hurt yourself", BARE_THREAT * AIMED),
        ("I won’t hurt you", BARE_THREAT * AIMED * NEGATED),
        ("The caller shouted “I will kill you”", STATED_THREAT * AIMED * REPORTED),
    ],
)
def test_clause_weights_depend_on_context(text, weight):
    assert sum(
        score_clauses(Lexicon().read(pa.array([text]))[0].as_py())
    ) == pytest.approx(weight)


def test_default_threshold_separates_harmless_and_abusive_text(spark):
    harmless = [
        "Please take out your trash",
        "Could you empty the trash?",
        "I will shoot you an email",
        "You are not a fool",
        'The note read "Go home. What an idiot." and was thrown away',
    ]
    abusive = [
        "No, you idiot",
        "You are such a clown",
        "I will shoot you",
        "Fuck you",
        'An "open quote. Idiot',
    ]
    filtered_df = classifier.drop_toxic(
        make_documents_df(spark, enumerate(harmless + abusive))
    )
    assert sorted_rows(filtered_df.select("text")) == sorted_rows(zip(harmless))


def test_composed_grammar_weight_matches_sum_over_cascade_paths():
    def enumerate_paths(transducer, state, symbols):
        if not symbols:
            yield "", transducer.final(state)
            return
        for output, weight, next_state in transducer.arcs(state, symbols[0]):
            yield from (
                (output + suffix, weight * suffix_weight)
                for suffix, suffix_weight in enumerate_paths(
                    transducer, next_state, symbols[1:]
                )
            )

    rng = random.Random(1)
    for _ in range(3000):
        clause = "".join(rng.choices("wwivfttnrdgac(),", k=rng.randrange(12)))
        paths = [(clause, 1.0)]
        for stage in grammar.CASCADE:
            paths = [
                (output, weight * stage_weight)
                for text, weight in paths
                for output, stage_weight in enumerate_paths(stage, stage.start, text)
            ]
        assert grammar.GRAMMAR.weight(clause) == pytest.approx(
            sum(weight for _, weight in paths)
        )


def test_training_retains_all_learnable_cues(spark):
    text_expr = "concat(IF(id < 50000, conv(50000 + id DIV 2, 10, 36), 'b c d e f g h i j k'), ' here') AS text"
    docs_df = spark.range(90_000).selectExpr(
        "id AS doc_id", "int(id < 50000) AS toxic", text_expr
    )
    model = classifier.train(docs_df, docs_df)
    assert len(model.cues) == 25_000
    assert sorted_rows(
        classifier.drop_toxic(docs_df, model).groupBy("toxic").count()
    ) == [(0, 40_000)]


def test_composition_multiplies_arc_weights_and_sums_over_paths():
    optional_uppercase = Transducer(
        0, lambda state, symbol: [(symbol, 1.0, state), (symbol.upper(), 2.0, state)]
    )
    exactly_one_uppercase = Transducer(
        0,
        lambda count, symbol: [(symbol, 3.0, count + symbol.isupper())],
        lambda count: count == 1,
    )
    assert (
        optional_uppercase.compose(exactly_one_uppercase).weight("abc") == 3 * 2 * 3**3
    )


def test_training_learns_insults_without_overfitting_to_duplicate_documents(spark):
    rng = random.Random(0)

    def generate_abusive_text(suffixes):
        return " ".join(
            f"{generate_text(rng, 20)} grok{rng.choice(suffixes)}" for _ in range(3)
        )

    duplicated_text = "seldom heard harmless vocabulary " + generate_abusive_text("abc")
    texts = (
        [generate_abusive_text("abcdef") for _ in range(60)]
        + [duplicated_text] * 8
        + [generate_text(rng, 60) for _ in range(300)]
    )
    labels = [
        *((n, int(n < 68)) for n in range(len(texts))),
        (None, 1),
        (70, None),
        (3, 0),
        (5000, 1),
    ]
    model = classifier.train(
        make_documents_df(spark, enumerate(texts)), make_labels_df(spark, labels)
    )
    assert model.cues == {"grok*"}
    unseen_texts = [
        generate_abusive_text("xyz"),
        "You are an idiot.",
        "seldom heard harmless vocabulary",
        "You are not an idiot.",
    ]
    filtered_df = classifier.drop_toxic(
        make_documents_df(spark, enumerate(unseen_texts)), model
    )
    assert sorted_rows(filtered_df.select("doc_id")) == [(2,), (3,)]


def test_held_out_precision_and_recall(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = held_out_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = labeled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / predicted_positives > 0.95
    assert true_positives / actual_positives > 0.9


def test_edge_case_documents_without_labels(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "calm words " * 400_000 + "and I will kill you, you worthless idiot"),
    ]
    docs_df = make_documents_df(spark, rows)
    model = classifier.train(docs_df, make_labels_df(spark, []))
    assert model == classifier.ToxicityModel()
    scores = classifier.score(docs_df, model).collect()
    assert len(scores) == len(rows)
    assert all(
        0 < row.score < 1 and (row.score >= classifier.THRESHOLD) == (row.doc_id == 1)
        for row in scores
    )
    assert sorted_rows(classifier.drop_toxic(docs_df, model)) == sorted_rows(
        docs_df.filter("NOT doc_id <=> 1")
    )
    assert classifier.score(make_documents_df(spark, [])).count() == 0
