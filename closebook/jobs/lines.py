"""Write the budget lines produced by a job and collect totals during the write."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from closebook.functions.money import total
from closebook.operators import posting
from closebook.plans.partitions import PartitionSet
from closebook.plans.stripes import SaltBuckets
from closebook.run import Run
from closebook.schemas import LINE_PARTITION_COLUMNS, LINES, SERIES_KEY
from closebook.sources.store import (
    Append,
    LedgerStore,
    ReplacePartitions,
    PreparedChange,
)


@dataclass(frozen=True)
class StagedLines:
    """Lines ``written`` ahead of a commit, with the ``count`` and ``total`` of the new lines.

    ``without_amount`` is the number of new lines with a null original amount.
    """

    written: PreparedChange
    count: int
    total: Decimal
    without_amount: int


def write_lines(
    store: LedgerStore,
    change: Append | ReplacePartitions,
    after_id: int,
    keep: Sequence[str] = (),
) -> StagedLines:
    """Write lines already partitioned into salt buckets. Lines with ids above ``after_id`` count as new."""
    observation = Observation()
    is_new = f"{LINES.id_column} > {after_id:d}"
    observed_df = change.rows.observe(
        observation,
        expr(f"greatest(max({LINES.id_column}), {after_id:d}) AS last_id"),
        expr(f"count_if({is_new}) AS count"),
        total(f"IF({is_new}, final_amount, NULL)").alias("total"),
        expr(f"count_if({is_new} AND original_amount IS NULL) AS without_amount"),
    )
    prepared_change = store.write_ahead(replace(change, rows=observed_df), keep)
    metrics = observation.get
    store.mark_ids_used(LINES, through=metrics.pop("last_id"))
    return StagedLines(prepared_change, **metrics)


def upsert_lines(
    store: LedgerStore, lines: DataFrame, import_df: DataFrame, run: Run
) -> PreparedChange:
    """Upsert ``import_df`` (one row per cell) into ``lines``: update cells flagged ``is_stored`` and insert the rest.

    Partitions with updates are shuffled and written once. Lines are sorted by id for the best compression.
    """
    updates = import_df.filter("is_stored")
    inserts = posting.build_imported_lines(import_df.filter("NOT is_stored"), run)
    affected_partitions = PartitionSet.of(updates, *LINE_PARTITION_COLUMNS)
    existing = lines.filter(affected_partitions.condition)
    salt_buckets = SaltBuckets.of(
        existing.unionByName(inserts).groupBy(*LINE_PARTITION_COLUMNS).count()
    )
    merged = posting.overwrite_cells(existing, updates, run, salt_buckets).unionByName(
        salt_buckets.deal(inserts, *SERIES_KEY).drop("stripe")
    )
    sorted_lines = merged.sortWithinPartitions(*LINE_PARTITION_COLUMNS, LINES.id_column)
    return store.write_ahead(
        ReplacePartitions(LINES.name, sorted_lines, affected_partitions)
    )
