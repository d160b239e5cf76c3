"""Sample SentencePiece encodings of documents for subword regularisation, and decode them back to text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8, regexp_replace

from closebook.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from closebook.llm.corpus import select_texts
from closebook.llm.pieces.lattice import Lattice
from closebook.llm.pieces.model import PieceModel
from closebook.llm.tasks import Columns, map_text_batches, distribute_library

SAMPLES = 2
ALPHA = 0.5

_BATCH_BYTES = 1 << 20
_ENCODED_SCHEMA = (
    "doc_id bigint, sample int, piece_ids array<int>, n_pieces bigint, "
    "log_prob double, log_inclusion double, round_trips boolean"
)


def encode(
    docs: DataFrame,
    model: PieceModel,
    samples: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full text, without replacement. Does not trigger a shuffle.

    Returns one row per sample: ``doc_id``, ``sample`` (zero-based, in draw order), ``piece_ids``, ``n_pieces``,
    ``log_prob``, ``log_inclusion`` and ``round_trips`` (whether decoding reproduces the text). Weighting the samples
    by ``exp(log_prob - log_inclusion)`` gives an unbiased estimate of a mean over all segmentations. A higher
    ``alpha`` favours the most likely segmentations more strongly.

    Sampling is seeded only by ``seed`` and the row's id, which may be null, so results are deterministic across
    partitionings and task retries, and duplicate rows get identical samples. A text with fewer than ``samples``
    segmentations returns all of them, a null or empty text returns a single empty list, and an empty input returns no
    rows. A task needs about 40 times the size of its longest text in memory. A span with no split points, such as a
    gene sequence, needs several times more and takes a few seconds per megabyte.
    """
    if samples < 1 or alpha < 0:
        raise ValueError(
            "There must be at least one sample, and alpha must not be negative"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        rngs = [
            np.random.default_rng(key)
            for key in batch["key"].to_numpy().view(np.uint64).tolist()
        ]
        samples_by_doc = list(
            Lattice(broadcast_model.value, batch["text"], alpha).sample(rngs, samples)
        )
        doc_offsets = sizes_to_offsets(
            [len(doc_samples) for doc_samples in samples_by_doc]
        )
        doc_indices = offsets_to_segment_ids(doc_offsets)
        pieces, log_probs, log_inclusions = zip(
            *(sample for doc_samples in samples_by_doc for sample in doc_samples),
            strict=True,
        )
        piece_ids = pa.ListArray.from_arrays(
            sizes_to_offsets([len(ids) for ids in pieces]), np.concatenate(pieces)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "sample": np.arange(len(doc_indices)) - doc_offsets[doc_indices],
            "piece_ids": piece_ids,
            "n_pieces": piece_ids.value_lengths(),
            "log_prob": log_probs,
            "log_inclusion": log_inclusions,
            "round_trips": pc.equal(
                broadcast_model.value.spell(piece_ids),
                batch["text"].take(doc_indices).cast(pa.large_binary()),
            ),
        }

    prefixed_df = select_texts(docs).selectExpr(
        "doc_id",
        f"xxhash64({seed:d}L, doc_id) AS key",
        "IF(text = '', text, concat(' ', text)) AS text",
    )
    return map_text_batches(prefixed_df, encode_batch, _ENCODED_SCHEMA, _BATCH_BYTES)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, replacing it if it already exists.

    Null lists, null ids and control pieces produce no text, and invalid UTF-8 is replaced with U+FFFD. An id outside
    the model's vocabulary fails the job.
    """
    distribute_library(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("binary")
    def decode_pieces(piece_ids: pa.Array) -> pa.Array:
        return broadcast_model.value.spell(piece_ids).cast(pa.binary())

    decoded = decode_pieces(
        expr("array_compact(ifnull(CAST(piece_ids AS array<int>), array()))")
    ).cast("string")
    return df.withColumn("text", regexp_replace(make_valid_utf8(decoded), "^ ", ""))
