"""Streaming sink that commits each micro-batch to a store exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closebook.errors import ConcurrentWrite
from closebook.ledger import Ledger
from closebook.plans.partitions import PartitionSet
from closebook.plans.staging import stage, staging_scope
from closebook.schemas import TableSpec
from closebook.sources.store import Change, LedgerStore, ReplacePartitions

# Keyword arguments for DataStreamWriter.trigger, such as {"availableNow": True}.
Trigger = Mapping[str, object] | None

_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def commit_micro_batches(
    stream: DataFrame,
    store: LedgerStore,
    name: str,
    build_changes: Callable[[DataFrame, Ledger], list[Change]],
    trigger: Trigger = None,
    dependencies: Sequence[TableSpec] = (),
) -> StreamingQuery:
    """Start a query that commits the result of ``build_changes`` for each micro-batch of new or updated rows.

    The batch ID is committed with the changes, so replays after a restart are idempotent. The checkpoint is kept
    inside the store because the two must stay consistent.
    Each batch reads the latest ledger snapshot. If another job modifies one of the batch's output tables or
    ``dependencies`` before the commit, the batch is retried against a new snapshot.
    """
    job = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(store.spark):
            # Staging evaluates the batch exactly once. Replayed batches need this too, to rebuild the streaming state.
            # It also moves the rows to the store's session, where adaptive query execution is available.
            staged = stage(batch_df, store.spark)
            snapshot = store.snapshot(*dependencies)
            while store.progress(job) is None or store.progress(job) < batch_id:
                try:
                    store.commit(
                        *build_changes(staged, snapshot.ledger),
                        progress={job: batch_id},
                        judged_by=snapshot,
                    )
                except ConcurrentWrite:
                    snapshot = store.snapshot(*dependencies)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.start(checkpointLocation=f"{store.folder}/_checkpoints/{name}")


def build_upsert(
    store: LedgerStore,
    table: str,
    df: DataFrame,
    key_columns: list[str],
    partition_columns: Sequence[str],
    deletes: DataFrame | None = None,
) -> ReplacePartitions:
    """Build a change that upserts ``df`` by key and removes existing rows whose keys appear in ``deletes``.

    Only the affected partitions are read and rewritten.
    """
    changed_rows = df if deletes is None else df.unionByName(deletes)
    partitions = PartitionSet.of(changed_rows, *partition_columns)
    if store.has_table(table):
        df = df.unionByName(
            store.table(table)
            .filter(partitions.condition)
            .join(changed_rows, key_columns, "left_anti")
        )
    return ReplacePartitions(table, df, partitions)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session is configured otherwise.

    Running totals keep one state entry per cell or journal indefinitely, so the state may outgrow the heap.
    """
    missing_config = {
        key: value
        for key, value in _ROCKSDB_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_config:
            spark.conf.unset(key)
