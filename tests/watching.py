"""Test helpers for counting Spark jobs, capturing writes and simulating concurrent jobs."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from closebook import LedgerStore
from closebook.jobs.close import LOCK_ONLY, close_period


def count_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by calling `func`."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


@contextmanager
def capture_writes(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written inside the block, including staging writes."""
    written_dfs: list[DataFrame] = []
    write_spy = property(lambda df: written_dfs.append(df) or DataFrameWriter(df))
    with patch.object(type(spark.range(0)), "write", write_spy):
        yield written_dfs


def open_concurrent_store(store: LedgerStore) -> LedgerStore:
    """Open a separate store instance on the same folder, as a concurrent job would."""
    return LedgerStore(
        store.spark, store.folder, seed=store.folder.removesuffix("-store")
    )


def lock_period(store: LedgerStore, period_id: int) -> None:
    report = close_period(store, period_id, LOCK_ONLY)
    assert report.outcome == "COMPLETED"


def inject_concurrent_job(
    store: LedgerStore,
    concurrent_job: Callable[[LedgerStore], object],
    before_commit: int = 1,
) -> None:
    """Run `concurrent_job` after a commit is prepared but before it is applied. `before_commit` selects the commit (1 = next)."""
    original_commit = store.commit
    countdown = iter(range(before_commit - 1, -1, -1))

    def patched_commit(*changes: object, **options: object) -> int:
        if next(countdown, None) == 0:
            concurrent_job(open_concurrent_store(store))
        return original_commit(*changes, **options)

    store.commit = patched_commit
