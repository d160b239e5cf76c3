"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its distinct shingles that also occur in the document. MinHash
estimates Jaccard similarity instead, which is near zero for a short item and a long document. As in LSH Ensemble
(Zhu et al., 2016), items are therefore partitioned by size, and each partition gets its own parameters. Documents are
split into windows no larger than the partition's items. This turns the containment threshold into a lower bound on the
probability that an item and one of the windows share a MinHash value, which determines the number of hash functions.

Boilerplate phrases would pair every item that contains them with every document that does. To avoid this, an item's
signature excludes the shingles most frequent across items, and compensates with more hash functions.

A size-bounded Bloom filter prunes nearly all windows during the scan. Only the remaining documents are joined with
the item signatures, and each candidate pair is verified against the exact shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    explode,
    expr,
    monotonically_increasing_id,
)

from closebook.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    hash_windows,
)
from closebook.llm.bloom import BloomFilter
from closebook.llm.corpus import (
    drop_by_identity,
    select_texts_with_identity,
    sanitize_text,
)
from closebook.llm.tasks import (
    IDENTITY_FIELD,
    Columns,
    map_arrow_batches,
    map_text_batches,
)
from closebook.llm.words import EncodedWords
from closebook.plans.joins import skew_join
from closebook.plans.staging import stage, stage_result

_ITEMS_PER_GROUP = 1024
# Minimum ratio of the shingles used for an item's signature to the shingles that a leak may be missing.
_MIN_SIGNATURE_RATIO = 1.25
# An item found in at most this many documents always counts as rare, however small the corpus.
_MAX_ALWAYS_RARE_DOCS = 2


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. A leak exactly at ``threshold`` is missed with probability below ``miss_rate``.

    A single-shingle item found in more than ``common_share`` of the documents is too common to be conclusive.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    common_share: float = 0.001

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} cannot be searched for")

    def sign(self, shingles: np.ndarray, num_unshared: int) -> tuple[int, np.ndarray]:
        """Return an item's window size and MinHash signature.

        ``shingles`` must be sorted rarest first. The first ``num_unshared`` of them occur in no other item.
        """
        max_missing = int(len(shingles) * (1 - self.threshold) + 1e-9)
        selected = shingles[
            : max(num_unshared, int(_MIN_SIGNATURE_RATIO * max_missing) + 1)
        ]
        window = 1 << len(selected).bit_length() >> 1
        # Any selected shingle present in a leak can be the minimum over both the item and the window containing it.
        match_prob = (len(selected) - max_missing) / (len(selected) + window - 1)
        num_hashes = (
            1
            if match_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log(1 - match_prob))
        )
        return window, np.outer(_hash_multipliers(window, num_hashes), selected).min(
            axis=1
        ).view(np.int64)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each match of a ``benchmark`` item (item_id, text).

    Matching ignores case and punctuation. An item with fewer words than a shingle is treated as a single shorter
    shingle, and matches wherever its words appear consecutively. Null and empty texts match nothing, pairs from
    duplicate rows are deduplicated, and null ids are reported as null. Either table may be empty. Very long texts are
    not truncated, and need about 10x their size in memory, or 40x if they have to be verified.
    """
    return _find_verified_leaks(docs, benchmark, config).select(
        "identity.doc_id", "item_id", "containment"
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and top match (``item_id``, ``containment``).

    Ties in containment are broken by the smallest item id. A clean row has a null item and a containment of 0.
    ``conclusive`` is true if at least one matched item is not just a common phrase.
    """
    leak_summary = (
        _find_verified_leaks(docs, benchmark, config)
        .groupBy("identity")
        .agg(
            expr("count(*) AS n_items"),
            expr("min(struct(-containment AS lack, item_id)) AS worst"),
            expr("bool_or(conclusive) AS conclusive"),
        )
    )
    return skew_join(
        select_texts_with_identity(docs).select("identity"),
        leak_summary,
        ["identity"],
        "left",
    ).selectExpr(
        "identity.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "ifnull(n_items, 0) AS n_items",
        "worst.item_id",
        "ifnull(-worst.lack, 0) AS containment",
        "conclusive IS TRUE AS conclusive",
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows with a conclusive leak, preserving all columns. Matches on common phrases are ignored."""
    return drop_by_identity(
        docs, _find_verified_leaks(docs, benchmark, config).filter("conclusive")
    )


def _find_verified_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    def compute_leaks() -> DataFrame:
        items = stage(_compute_item_signatures(benchmark, config))
        signatures = items.select("entry_id", explode("minima").alias("minimum"))
        # Safe to collect: window sizes are powers of two, and shorter shingles always have a window size of 1.
        partitions = (
            items.groupBy("width", "window").agg(F.max(array_size("minima"))).collect()
        )
        candidate_docs = stage(
            _find_candidate_docs(
                docs, config, partitions, BloomFilter.of(signatures, "minimum")
            )
        )
        probes = candidate_docs.select("identity", explode("minima").alias("minimum"))
        candidate_pairs = (
            skew_join(probes, signatures, ["minimum"])
            .select("identity", "entry_id")
            .distinct()
        )
        scored_pairs = _containments(
            candidate_pairs, items, candidate_docs, config.shingle_words
        )
        leaks = stage(scored_pairs.filter(col("containment") >= config.threshold))
        return (
            skew_join(
                leaks,
                _flag_conclusive_items(items, leaks, docs.count(), config),
                ["entry_id"],
            )
            .groupBy("identity", "item_id")
            .agg(
                F.max("containment").alias("containment"),
                bool_or("conclusive").alias("conclusive"),
            )
        )

    return stage_result(docs.sparkSession, compute_leaks)


def _flag_conclusive_items(
    items: DataFrame, leaks: DataFrame, num_docs: int, config: LeakSearchConfig
) -> DataFrame:
    """Return the matched items, flagged ``conclusive`` if they are rare or longer than one shingle."""
    is_rare = col("count") <= max(config.common_share * num_docs, _MAX_ALWAYS_RARE_DOCS)
    conclusive = (is_rare | (array_size("words") > config.shingle_words)).alias(
        "conclusive"
    )
    return items.join(leaks.groupBy("entry_id").count(), "entry_id").select(
        "entry_id", "item_id", conclusive
    )


def _containments(
    candidates: DataFrame, items: DataFrame, suspects: DataFrame, width: int
) -> DataFrame:
    """Compute the exact ``containment`` of every candidate pair.

    One document may contain an entire benchmark, so its candidate items are grouped to avoid reshingling it per item.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            scores = []
            for doc_words, item_group in zip(
                batch["words"], batch["bunch"], strict=True
            ):
                queries = [
                    (item["words"], min(width, len(item["words"])))
                    for item in item_group.values
                ]
                doc_shingles = {
                    n: _shingle_set(doc_words, n) for n in {n for _, n in queries}
                }
                for item_words, n in queries:
                    item_shingles = _shingle_set(item_words, n)
                    scores.append(
                        len(item_shingles & doc_shingles[n]) / len(item_shingles)
                    )
            yield {
                "identity": batch["identity"].take(
                    pc.list_parent_indices(batch["bunch"])
                ),
                "entry_id": batch["bunch"].flatten().field("entry_id"),
                "containment": scores,
            }

    item_groups = (
        skew_join(candidates, items.select("entry_id", "words"), ["entry_id"])
        .groupBy("identity", expr(f"entry_id DIV {_ITEMS_PER_GROUP} AS part"))
        .agg(expr("collect_list(struct(entry_id, words)) AS bunch"))
    )
    joined = skew_join(
        item_groups.drop("part"), suspects.select("identity", "words"), ["identity"]
    )
    return map_arrow_batches(
        joined, score_batches, f"{IDENTITY_FIELD}, entry_id bigint, containment double"
    )


def _shingle_set(words: pa.ListScalar, width: int) -> set[tuple[str, ...]]:
    tokens = words.values.to_numpy(zero_copy_only=False).tolist()
    return set(zip(*(tokens[start:] for start in range(width)), strict=False))


def _compute_item_signatures(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each non-empty item's ``words``, size partition (``width``, ``window``) and signature (``minima``)."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        words = _normalize_words(batch["text"])
        widths = np.clip(words.sizes, 1, config.shingle_words).tolist()
        by_width = {width: _hash_shingles(words, width) for width in set(widths)}
        by_row = (by_width[width] for width in widths)
        shingles = [
            np.unique(hashes[offsets[i] : offsets[i + 1]]).view(np.int64)
            for i, (hashes, offsets) in enumerate(by_row)
        ]
        return {
            "item_id": batch["item_id"],
            "words": words.lists(),
            "width": widths,
            "shingles": shingles,
        }

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            shingles = (
                ranked.values.field("shingle").to_numpy().view(np.uint64)
                for ranked in batch["ranked"]
            )
            windows, minhashes = zip(
                *map(config.sign, shingles, batch["unshared"].to_pylist()), strict=True
            )
            yield {
                "entry_id": batch["entry_id"],
                "window": windows,
                "minima": minhashes,
            }

    texts = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    shingled = map_text_batches(
        texts,
        shingle_batch,
        "item_id bigint, words array<string>, width int, shingles array<bigint>",
    )
    items = stage(shingled.withColumn("entry_id", monotonically_increasing_id()))
    item_shingles = items.select("entry_id", explode("shingles").alias("shingle"))
    ranked_shingles = (
        skew_join(item_shingles, item_shingles.groupBy("shingle").count(), ["shingle"])
        .groupBy("entry_id")
        .agg(
            expr("sort_array(collect_list(struct(count, shingle))) AS ranked"),
            expr("count_if(count = 1) AS unshared"),
        )
    )
    signatures = map_arrow_batches(
        ranked_shingles,
        compute_signatures,
        "entry_id bigint, window int, minima array<bigint>",
    )
    return items.drop("shingles").join(signatures, "entry_id")


def _hash_multipliers(window: int, count: int) -> np.ndarray:
    """Return an odd multiplier for each of a size partition's first ``count`` hash functions."""
    return mix64(np.arange(count, dtype=np.uint64) + (window << 32)) | 1


def _find_candidate_docs(
    docs: DataFrame, config: LeakSearchConfig, partitions: list[Row], bloom: BloomFilter
) -> DataFrame:
    """Return the documents with a window MinHash in the Bloom filter, with their ``words`` and matching ``minima``."""
    broadcast_bloom = docs.sparkSession.sparkContext.broadcast(bloom)

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        words = _normalize_words(batch["text"])
        hits = [np.empty((0, 2), np.int64)]
        by_width = {
            width: _hash_shingles(words, width)
            for width in {partition.width for partition in partitions}
        }
        for width, window, num_hashes in partitions:
            text_indices, windows = _build_windows(
                *by_width[width], window, config.threshold
            )
            for multiplier in _hash_multipliers(window, num_hashes):
                minhashes = (windows * multiplier).min(axis=0)
                matches = broadcast_bloom.value.positions_of_members(minhashes)
                hits.append(
                    np.column_stack(
                        [text_indices[matches], minhashes[matches].view(np.int64)]
                    )
                )
        rows, minhashes = np.unique(np.concatenate(hits), axis=0).T
        offsets = run_offsets(rows)
        rows = rows[offsets[:-1]]
        return {
            "identity": batch["identity"].take(rows),
            "words": words.lists().take(rows),
            "minima": pa.LargeListArray.from_arrays(offsets, minhashes),
        }

    return map_text_batches(
        select_texts_with_identity(docs),
        filter_batch,
        f"{IDENTITY_FIELD}, words array<string>, minima array<bigint>",
    )


def _normalize_words(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.split(texts)
    return words.respelled(
        pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", "")
    )


def _hash_shingles(words: EncodedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts as a flat array, and each text's offset into it."""
    starts = sizes_to_offsets(words.sizes + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = words.names()
    counts = np.maximum(words.sizes - width + 1, 0)
    return hash_windows(padded, width)[
        concat_ranges(starts[:-1], counts)
    ], sizes_to_offsets(counts)


def _build_windows(
    shingles: np.ndarray, offsets: np.ndarray, window: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index, and a shingle matrix with one column per window.

    A text's last window is padded with its last shingle. Texts too short to reach ``threshold`` for any item in the
    size partition produce no windows.
    """
    sizes = np.diff(offsets)
    counts = np.where(sizes >= threshold * window, -(-sizes // window), 0)
    text_indices = offsets_to_segment_ids(sizes_to_offsets(counts))
    starts = offsets[text_indices] + window * concat_ranges(
        np.zeros_like(counts), counts
    )
    return (
        text_indices,
        shingles[
            np.minimum(
                starts + np.arange(window)[:, None], offsets[text_indices + 1] - 1
            )
        ],
    )
