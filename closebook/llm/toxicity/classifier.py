"""Predict the probability that a document is toxic from the weight of its matched clauses."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    expr,
    lit,
    log1p,
    struct,
    when,
    xxhash64,
)

from closebook.llm.corpus import sanitize_text, select_texts
from closebook.llm.tasks import distribute_library
from closebook.llm.toxicity.grammar import score_clauses
from closebook.llm.toxicity.lexicon import Lexicon, learn_cues
from closebook.plans.staging import prompt_shuffle_cleanup, stage, staging_scope

THRESHOLD = 0.3
MAX_EXAMPLES = 100_000

# Default coefficients: the intercept (log odds of an empty text), then slopes for log(1 + weight) and log(1 + length).
_PRIOR = (-3.0, 4.0, -0.2)
_PRIOR_STRENGTH = 0.3
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult cues and logistic regression coefficients. The default uses only the English seed words."""

    cues: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = _PRIOR


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Learn insult cues and fit a logistic regression on the documents listed in ``labels`` (doc_id, toxic).

    At most ``max_examples`` labels are sampled by ID hash so they can be broadcast, which avoids shuffling the
    corpus. This also bounds the number of cues, since each needs at least one toxic example's worth of votes. Labels
    other than 0 and 1 are ignored, and an ID with both is toxic. Returns the default model if no labels are usable.
    """
    spark = docs.sparkSession
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        expr("max(int(toxic)) = 1 AS toxic")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    with staging_scope(spark), prompt_shuffle_cleanup(spark):
        examples = stage(select_texts(docs).join(broadcast(sampled_labels), "doc_id"))
        cues = learn_cues(examples)
        doc_stats = examples.select(
            "toxic", _match_stats(spark, cues, col("text")).alias("matches")
        )
        # Both features are logarithms below 25, so rounding bounds the number of groups collected to the driver.
        feature_counts = (
            doc_stats.groupBy(
                *(F.round(feature, 1) for feature in _build_features()), "toxic"
            )
            .count()
            .collect()
        )
    return ToxicityModel(
        cues,
        _fit_logistic_regression(
            np.array(sorted(feature_counts), float).reshape(-1, 4)
        ),
    )


def score(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), and matched clause ``weight`` and count (``n_clauses``).

    The score depends only on the text. Null and empty texts have no matches and score low. Rows are processed
    independently of their IDs, without a shuffle; empty input returns no rows. Very long texts are not truncated
    and need about 10x their size in memory.
    """
    doc_stats = select_texts(docs).select(
        "doc_id",
        _match_stats(docs.sparkSession, model.cues, col("text")).alias("matches"),
    )
    return doc_stats.select(
        "doc_id",
        _predict_probability(model).alias("score"),
        "matches.weight",
        "matches.n_clauses",
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    matches = _match_stats(docs.sparkSession, model.cues, sanitize_text("text"))
    doc_stats = docs.select(struct("*").alias("row"), matches.alias("matches"))
    return doc_stats.filter(_predict_probability(model) < threshold).select("row.*")


def _match_stats(spark: SparkSession, cues: frozenset[str], text: Column) -> Column:
    """Return a struct of a text's total match ``weight``, matched clause count and ``length`` in symbols."""
    distribute_library(spark)
    lexicon = spark.sparkContext.broadcast(Lexicon(cues))

    @arrow_udf("weight double, n_clauses bigint, length bigint")
    def match_clauses(batch: pa.Array) -> pa.Array:
        encoded_texts = lexicon.value.read(batch)
        weights = [score_clauses(symbols) for symbols in encoded_texts.to_pylist()]
        columns = {
            "weight": pa.array(map(sum, weights), pa.float64()),
            "n_clauses": pa.array(
                (np.count_nonzero(clause_weights) for clause_weights in weights),
                pa.int64(),
            ),
            "length": pc.binary_length(encoded_texts).cast(pa.int64()),
        }
        return pa.record_batch(columns).to_struct_array()

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each field accessed.
    return match_clauses.asNondeterministic()(text)


def _build_features() -> tuple[Column, Column]:
    """Build the log-weight and log-length features. Length is zeroed for unmatched texts so they all score the same."""
    weight = col("matches.weight")
    return log1p(weight), when(weight > 0, log1p("matches.length")).otherwise(0.0)


def _predict_probability(model: ToxicityModel) -> Column:
    intercept, *slopes = model.coefficients
    log_odds = sum(
        (
            slope * feature
            for slope, feature in zip(slopes, _build_features(), strict=True)
        ),
        lit(intercept),
    )
    return 1 / (1 + exp(-log_odds))


def _fit_logistic_regression(feature_counts: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized toward the prior, on rows of two features, a label and a count."""
    features = np.column_stack([np.ones(len(feature_counts)), feature_counts[:, :2]])
    labels = feature_counts[:, 2]
    counts = feature_counts[:, 3]
    coefficients = np.array(_PRIOR)
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (counts * (labels - predicted)) - _PRIOR_STRENGTH * (
            coefficients - _PRIOR
        )
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + _PRIOR_STRENGTH * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(features @ step).max(initial=0) / 2)
    return tuple(coefficients.tolist())
