"""Remove the words of every sliding window that also occurs in a document with a smaller id.

Recompression assigns each window an anchor, and consecutive windows with the same anchor form a *run*. The first pass
shuffles only runs, about one per twenty words, and resolves most of them as a whole:

* If no other document has the anchor, none of the run's windows can be a duplicate.
* If an earlier document has the same run, all of its windows are duplicates.

The remaining runs lie at the boundaries of duplicate passages, and only their windows are compared individually. Runs
and windows are treated as equal if both their anchor's 56-bit hash and their own 64-bit hash (the ``name`` column)
match. Each is compared against the minimum document id for its hash, so a very common passage causes neither a
pairwise join explosion nor a skewed task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from closebook.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_windows,
)
from closebook.llm.corpus import select_texts_with_identity
from closebook.llm.repeats.recompression import window_anchors
from closebook.llm.tasks import IDENTITY_FIELD, Columns, map_text_batches
from closebook.llm.words import EncodedWords
from closebook.plans.joins import skew_join
from closebook.plans.staging import stage, stage_result

WINDOW_WORDS = 50

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_WINDOW_RUN_SCHEMA = (
    f"{IDENTITY_FIELD}, anchor bigint, name bigint, start int, windows int"
)


def remove_repeats(docs_df: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans and the deduplicated ``text`` for each row.

    Text is split on ASCII whitespace, and the remaining words are joined with single spaces. Spans are zero-based word
    offsets with an exclusive ``stop``. Windows are matched against the original input, and repeats within a single
    document are kept. Null and empty texts have no words. Rows with the same id are not deduplicated against each
    other, rows with a null id are excluded from matching, and empty input returns no rows. A very long text needs
    about 25 times its size in memory in a single task.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word")
    texts_df = select_texts_with_identity(docs_df)
    repeats_df = stage_result(
        docs_df.sparkSession, lambda: _find_repeated_windows(texts_df, window_words)
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}, text string"
    return map_text_batches(
        texts_df.join(repeats_df, "identity", "left"),
        partial(_cut, width=window_words),
        schema,
    )


def _find_repeated_windows(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the runs of duplicate windows, as a ``stretches`` array, for each ``identity`` that has any."""
    spark = texts_df.sparkSession
    shared_df = stage_result(spark, lambda: _find_shared_runs(texts_df, width))
    unresolved_df = texts_df.join(
        _group_runs_by_document(shared_df.filter("NOT repeats"), "anchor"), "identity"
    )
    windows_df = stage(
        map_text_batches(
            unresolved_df, partial(_explode_windows, width=width), _WINDOW_RUN_SCHEMA
        )
    )
    repeats_df = skew_join(
        windows_df,
        _aggregate_sources(windows_df).filter("first_id < last_id"),
        ["anchor", "name"],
    )
    repeats_df = repeats_df.filter("first_id < identity.doc_id").select(
        "identity", "start", "windows"
    )
    return _group_runs_by_document(
        shared_df.filter("repeats").select(repeats_df.columns).unionByName(repeats_df)
    )


def _find_shared_runs(texts_df: DataFrame, width: int) -> DataFrame:
    """Find runs seen in an earlier document (``repeats``), or whose cross-document anchor has several distinct runs."""
    runs_df = stage(
        map_text_batches(
            texts_df, partial(_extract_window_runs, width=width), _WINDOW_RUN_SCHEMA
        )
    )
    anchors_df = _aggregate_sources(runs_df, ("anchor",)).filter("first_id < last_id")
    anchors_df = anchors_df.selectExpr(
        "anchor", "least_name != greatest_name AS varies"
    )
    shared_df = stage(skew_join(runs_df, anchors_df, ["anchor"]))
    flagged_df = skew_join(shared_df, _aggregate_sources(shared_df), ["anchor", "name"])
    flagged_df = flagged_df.withColumn("repeats", expr("first_id < identity.doc_id"))
    return flagged_df.filter("repeats OR varies").select(
        "identity", "anchor", "start", "windows", "repeats"
    )


def _aggregate_sources(
    runs_df: DataFrame, group_cols: tuple[str, ...] = ("anchor", "name")
) -> DataFrame:
    return runs_df.groupBy(*group_cols).agg(
        F.min("identity.doc_id").alias("first_id"),
        F.max("identity.doc_id").alias("last_id"),
        F.min("name").alias("least_name"),
        F.max("name").alias("greatest_name"),
    )


def _group_runs_by_document(runs_df: DataFrame, *extra_cols: str) -> DataFrame:
    sorted_runs = sort_array(collect_list(struct("start", "windows", *extra_cols)))
    return runs_df.groupBy("identity").agg(sorted_runs.alias("stretches"))


def _extract_window_runs(batch: pa.RecordBatch, width: int) -> Columns:
    """Emit one row per run, hashed as the sum of its window hashes so that matching runs have the same windows."""
    words = EncodedWords.split(batch["text"])
    word_hashes = words.names()
    counts = np.maximum(words.sizes - width + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    doc_indices = offsets_to_segment_ids(sizes_to_offsets(counts))
    anchors = window_anchors(word_hashes, width)[starts]
    bounds = run_offsets(anchors, doc_indices)
    run_starts = bounds[:-1]
    return {
        "identity": batch["identity"].take(doc_indices[run_starts]),
        "anchor": anchors[run_starts].view(np.int64),
        "name": np.add.reduceat(
            hash_windows(word_hashes, width)[starts], run_starts
        ).view(np.int64),
        "start": starts[run_starts] - words.offsets[doc_indices[run_starts]],
        "windows": np.diff(bounds),
    }


def _explode_windows(batch: pa.RecordBatch, width: int) -> Columns:
    """Explode the runs in each document's ``stretches`` array into single-window runs."""
    words = EncodedWords.split(batch["text"])
    run_starts, counts, anchors = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    doc_indices = np.repeat(
        offsets_to_segment_ids(
            sizes_to_offsets(batch["stretches"].value_lengths().to_numpy())
        ),
        counts,
    )
    starts = concat_ranges(run_starts, counts)
    return {
        "identity": batch["identity"].take(doc_indices),
        "anchor": np.repeat(anchors, counts),
        "name": hash_windows(words.names(), width)[
            words.offsets[doc_indices] + starts
        ].view(np.int64),
        "start": starts,
        "windows": np.ones_like(starts),
    }


def _cut(batch: pa.RecordBatch, width: int) -> Columns:
    n_words = []
    n_removed = []
    removed = []
    cleaned_texts = []
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    for text, runs in zip(texts, batch["stretches"], strict=True):
        words = text.split()
        n_words.append(len(words))
        removed.append(
            _merge_covered_spans(runs.values, width) if runs.is_valid else []
        )
        for start, stop in reversed(removed[-1]):
            del words[start:stop]
        n_removed.append(n_words[-1] - len(words))
        cleaned_texts.append(b" ".join(words))
    doc_id = batch["identity"].field("doc_id")
    return {
        "doc_id": doc_id,
        "n_words": n_words,
        "n_removed": n_removed,
        "removed": removed,
        "text": cleaned_texts,
    }


def _merge_covered_spans(runs: pa.StructArray, width: int) -> list[tuple[int, int]]:
    """Return the word spans covered by sorted runs, merging spans that overlap or are adjacent."""
    starts = runs.field("start").to_numpy()
    stops = starts + runs.field("windows").to_numpy() + (width - 1)
    gaps = starts[1:] > stops[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(),
            stops[np.append(gaps, True)].tolist(),
            strict=True,
        )
    )
