"""Turn raw documents into training tokens: toxicity filtering, deduplication, decontamination and tokenization.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES is a directory containing the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage takes the
session, the previous stage's output and that directory. Every stage except the last only filters rows, preserving all
input columns. Null text is treated as empty, rows with a null ID are processed normally, and every stage accepts empty
input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from closebook import build_session
from closebook.llm import decontamination, exact_copies, queries, simhash
from closebook.llm.pieces import codec
from closebook.llm.toxicity import classifier
from closebook.plans.staging import stage_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the document labels and drop toxic documents. Empty texts and duplicate rows are kept."""
    return classifier.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest and breaking ties by smallest ID."""
    return exact_copies.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, from each connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty texts and duplicate rows are kept."""
    return decontamination.drop_leaks(docs, queries.read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as distinct sampled segmentations, and verify each with a round-trip decode."""
    return codec.encode(docs, queries.load_piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next one is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return queries.read(spark, sf_dir, "documents")
        _, transform = STAGES[num_stages - 1]
        return stage_result(
            spark, lambda: transform(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
