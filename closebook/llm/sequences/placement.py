"""Assign each piece a sequence and an offset, using a single packing plan for the whole table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from closebook.llm.arrays import sizes_to_offsets
from closebook.llm.sequences.planning import PackingConfig, Pattern, plan_packing
from closebook.plans.ordering import number_rows
from closebook.plans.staging import stage

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def place_pieces(
    pieces_df: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces_df`` (doc_id, piece, length), aiming for the fewest sequences.

    Pieces of equal length are assigned in ``doc_id`` and ``piece`` order, so the result does not depend on the
    partitioning. Duplicate rows and null ids are placed like any other row, extra columns are preserved, and empty
    input returns no rows. Raises ``ValueError`` if a length is null or not between 1 and the capacity.
    """
    staged_df = stage(
        pieces_df.select(col("length").cast("long"), struct("*").alias("row"))
    )
    histogram = _collect_length_histogram(staged_df, config.capacity)
    slots = np.array(
        list(_generate_slots(plan_packing(histogram, config), histogram)), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    ranked_df = number_rows(
        staged_df, "rank", ["length", "row.doc_id", "row.piece"], after=-1
    )
    # Safe to broadcast: with few patterns per length and few lengths per pattern, the capacity bounds the slot table.
    joined_df = ranked_df.join(
        broadcast(
            staged_df.sparkSession.createDataFrame(
                pa.table(list(slots.T), _SLOT_COLUMNS)
            )
        ),
        "length",
    )
    row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % per_sequence * length")
        )
    )
    return (
        joined_df.filter("rank BETWEEN first_rank AND last_rank")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    sequences_df = placed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _collect_length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    """Count the pieces of each length, collecting at most ``capacity + 1`` rows to the driver."""
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        df.groupBy(expr(f"IF(length BETWEEN 1 AND {capacity:d}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _generate_slots(
    patterns: list[Pattern], histogram: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and the position of the first piece for each pattern and length."""
    next_rank = sizes_to_offsets(histogram).tolist()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += pattern.sequences * count
            yield length, first_rank, next_rank[
                length
            ] - 1, count, first_sequence, offset
            offset += count * length
        first_sequence += pattern.sequences
