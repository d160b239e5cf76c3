"""Predefined queries over the corpus operators. Each takes a Spark session and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, sha2

from closebook.llm import decontamination, exact_copies, simhash
from closebook.llm.corpus import in_fold
from closebook.llm.ngram.model import train_and_score
from closebook.llm.pages.extraction import extract_main_text
from closebook.llm.pieces import codec
from closebook.llm.pieces.model import PieceModel
from closebook.llm.repeats.removal import remove_repeats
from closebook.llm.sequences.placement import place_pieces
from closebook.llm.sequences.planning import PackingConfig
from closebook.llm.sequences.tokens import tokenize_and_split
from closebook.llm.token_counts import count_tokens
from closebook.llm.toxicity import classifier
from closebook.llm.vocabularies import resolve_tokenizer_path
from closebook.llm.warc import archive
from closebook.llm.whitening import grid
from closebook.llm.whitening import model as whitening
from closebook.plans.staging import new_shared_path, stage

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
EMBEDDING_GRID = grid.Grid(steps_per_unit=64, origin=1_000_000)
WHITENED_COMPONENTS = 16

# The held-out fold for each model, as (fold, number of folds).
LANGUAGE_MODEL_FOLD = (2, 7)
TOXICITY_FOLD = (2, 4)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def load_piece_model() -> PieceModel:
    """Load the SentencePiece model used to encode documents."""
    return PieceModel.from_file(resolve_tokenizer_path(PIECE_MODEL))


def train_toxicity_model(docs_df: DataFrame, folder: str) -> classifier.ToxicityModel:
    """Train a toxicity classifier on the documents in the folder's ``labels`` table, excluding the held-out fold."""
    return classifier.train(
        docs_df,
        read(docs_df.sparkSession, folder, "labels").filter(~in_fold(*TOXICITY_FOLD)),
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with inclusion scores and a round-trip check."""
    return codec.encode(read(spark, folder, "documents"), load_piece_model())


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read(spark, folder, "pages"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace differences."""
    duplicates_df = exact_copies.find_exact_duplicates(read(spark, folder, "documents"))
    return duplicates_df.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six of seven folds."""
    docs_df = read(spark, folder, "documents")
    scores_df = train_and_score(
        docs_df, in_fold(*LANGUAGE_MODEL_FOLD), new_shared_path(spark, "language-model")
    )
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and BPE tokens in each document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read(spark, folder, "documents"), resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity with a classifier trained on three of four folds of the labels."""
    docs_df = read(spark, folder, "documents")
    return classifier.score(docs_df, train_toxicity_model(docs_df, folder)).select(
        "doc_id",
        in_fold(*TOXICITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= classifier.THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and report the item with the highest coverage."""
    return decontamination.flag_leaks(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages found in earlier documents, and return word counts and a SHA-256 of each remaining text."""
    deduplicated_df = remove_repeats(read(spark, folder, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components_df = simhash.find_near_duplicates(read(spark, folder, "documents"))
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, then read each record back through the index and return its metadata."""
    pages_df = read(spark, folder, "pages")
    archive_path = new_shared_path(spark, "archive")
    archive.write_archive(pages_df, archive_path)
    return archive.fetch_captures(pages_df, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences, and return each piece's position and a checksum of its token ids."""
    docs_df = read(spark, folder, "documents")
    pieces_df = tokenize_and_split(
        docs_df,
        resolve_tokenizer_path(BYTE_PAIR_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return place_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        PackingConfig(SEQUENCE_TOKENS),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leading whitened components of each embedding, fitted on the quantized, deduplicated vectors."""
    quantized_df = grid.quantize(
        read(spark, folder, "embeddings").select("vec_id", "embedding"),
        "embedding",
        EMBEDDING_GRID,
    )
    distinct_df = stage(quantized_df.select("embedding").distinct())
    model = whitening.fit(distinct_df, "embedding", WHITENED_COMPONENTS)
    whitened_df = whitening.whiten(quantized_df, "embedding", model).select(
        "vec_id",
        "whitened",
        grid.exact_deviation("embedding", model.count, model.sums).alias("deviation"),
    )
    return whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained).cast("array<double>")[col("place")].alias("explained"),
        lit(whitening.identity_error(distinct_df, "embedding", model)).alias(
            "identity_error"
        ),
    )
