"""SimHash near-duplicate detection: link documents whose fingerprints are within a small Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from closebook.llm.components import connected_components
from closebook.llm.corpus import select_texts_with_identity, select_by_identity
from closebook.llm.hamming_join import find_spanning_edges
from closebook.llm.tasks import IDENTITY_FIELD, Columns, map_text_batches
from closebook.plans.joins import skew_join
from closebook.plans.staging import stage, stage_result

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Only distinct fingerprints are joined, so exact duplicates add no comparisons. Texts without words, including null
    texts, have fingerprint 0 and are linked like any other. Duplicate input rows each produce an output row,
    ``component_id`` is null only if every id in the component is null, and empty input returns no rows. A very long
    text is hashed in a single task, which holds all its shingles in memory at once.
    """
    components_df = _assign_components(docs_df, shingle_words, max_distance)
    return components_df.selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id from each ``find_near_duplicates`` component, preserving all columns."""
    return select_by_identity(
        docs_df,
        _assign_components(docs_df, shingle_words, max_distance).filter(
            "identity = leader"
        ),
    )


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with too few words is a single shingle.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _assign_components(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``leader`` (the smallest identity in its component)."""

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return {
            "identity": batch["identity"],
            "fingerprint": [compute_simhash(text, shingle_words) for text in texts],
        }

    def build_components() -> DataFrame:
        fingerprints_df = stage(
            map_text_batches(
                select_texts_with_identity(docs_df),
                compute_fingerprints,
                f"{IDENTITY_FIELD}, fingerprint bigint",
            )
        )
        roots_df = connected_components(
            find_spanning_edges(fingerprints_df, max_distance)
        ).toDF("fingerprint", "root")
        members_df = skew_join(fingerprints_df, roots_df, ["fingerprint"], "left")
        members_df = stage(
            members_df.withColumn("root", coalesce("root", "fingerprint"))
        )
        return skew_join(
            members_df,
            members_df.groupBy("root").agg(F.min("identity").alias("leader")),
            ["root"],
        ).drop("root")

    return stage_result(docs_df.sparkSession, build_components)
