"""Staging of intermediate results as Parquet in the cluster's shared checkpoint directory.

A staged result survives executor loss, truncates the lineage of an iterative plan and has a known
size on disk, which Spark uses to decide whether to broadcast it.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from closebook.errors import Refused
from closebook.sources.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Readers only receive a path after its write completes, so no _SUCCESS marker is needed.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("staging_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise Refused(f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
    return _local_temp_folder().name


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for output that persists as long as that folder does."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared folder and read them back, optionally in another session.

    The files are kept until the enclosing ``staging_scope`` exits or, if there is none, until the application ends.
    """
    spark = session or rows.sparkSession
    path = f"{_scope.get() or _application_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"
    rows.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the files staged within the block on exit, so they do not accumulate in a long-running application."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and clean up its intermediate staging and shuffle files."""
    outer_context = copy_context()
    with staging_scope(spark), prompt_shuffle_cleanup(spark):
        return outer_context.run(stage, compute())


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each action in the block completes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks in one step do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted with its contents when the process exits."""
    return tempfile.TemporaryDirectory(prefix="closebook-", ignore_cleanup_errors=True)


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    return TemporaryFolder(spark, parent).path
