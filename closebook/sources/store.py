"""Versioned storage for job output, with atomic multi-table commits.

Spark's file sinks cannot update two tables atomically, but a budget header must never be visible without
its lines. Each write therefore goes to a new folder, and a small manifest, published last, lists the
folders that make up each table. An interrupted job leaves only unreferenced folders. Files are
immutable and never deleted, and reading a table is a plain scan of its folders.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from threading import RLock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook.errors import ConcurrentWrite
from closebook.ledger import Ledger
from closebook.plans.locating import FileSelection
from closebook.plans.ordering import (
    SLICE_COLUMNS,
    SortOrder,
    stage_sorted_slices,
    number_slices,
)
from closebook.plans.partitions import PartitionSet
from closebook.plans.staging import WRITE_OPTIONS, run_concurrently
from closebook.schemas import LEDGER_TABLES, LINE_PARTITION_COLUMNS, LINES, TableSpec
from closebook.session import configure_file_listing
from closebook.sources.folders import Folder
from closebook.sources.tables import table_path

# Each write gets a partition-style folder name, so that multiple writes can be read as one table.
_WRITE_ID_COLUMN = "write_id"
_MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class Append:
    """Append rows to a table. Reports may use a file format other than Parquet."""

    table: str
    rows: DataFrame
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Overwrite:
    """Overwrite an entire table."""

    table: str
    rows: DataFrame
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ReplacePartitions:
    """Drop the existing rows in ``partitions`` and append ``rows``. Other partitions are not rewritten.

    Budget lines are partitioned by budget and period, and may be replaced by budget alone. Any other
    table is partitioned by ``partitions.columns``.
    """

    table: str
    rows: DataFrame
    partitions: PartitionSet
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RewriteFiles:
    """Replace the selected ``files`` of an unpartitioned table with ``rows``. Its other files remain active."""

    table: str
    rows: DataFrame
    files: FileSelection
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class PreparedChange:
    """A change whose files were already written by ``LedgerStore.write_ahead`` and only need to be committed."""

    table: str
    change: Change
    part: _Part


Change = Append | Overwrite | ReplacePartitions | RewriteFiles | PreparedChange


@dataclass(frozen=True)
class Snapshot:
    """The ``ledger`` at a given ``version``, with the read set (``tables``) to check for conflicts on commit."""

    version: int
    ledger: Ledger
    tables: Sequence[str]


def retry_on_conflict[Result](transaction: Callable[[], Result]) -> Result:
    """Run a transaction that takes a snapshot and commits, retrying a limited number of times on write conflicts."""
    for _ in range(_MAX_ATTEMPTS - 1):
        with suppress(ConcurrentWrite):
            return transaction()
    return transaction()


@dataclass(frozen=True)
class _Part:
    """The output folder of one write, with its active ``partitions`` and its replaced ones (``lost``).

    Once some of its files have been rewritten, ``files`` holds the path suffixes of the remaining ones.
    """

    path: str
    schema: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partitioned_by: Sequence[str] = ()
    partitions: Sequence[Sequence[int]] = ()
    lost: Sequence[Sequence[int]] = ()
    files: Sequence[str] | None = None

    @property
    def folders(self) -> list[str]:
        """The minimal list of paths covering exactly the active partitions or files."""
        if not self.partitioned_by:
            return (
                [self.path]
                if self.files is None
                else [self.path + suffix for suffix in self.files]
            )
        incomplete_prefixes = {
            tuple(ids[:depth]) for ids in self.lost for depth in range(len(ids))
        }
        complete_prefixes = set()
        for ids in map(tuple, self.partitions):
            complete_prefixes.add(
                next(
                    ids[:depth]
                    for depth in range(len(ids) + 1)
                    if ids[:depth] not in incomplete_prefixes
                )
            )
        return [
            "/".join([self.path, *map("{}={}".format, self.partitioned_by, ids)])
            for ids in sorted(complete_prefixes)
        ]

    def without(self, dropped: PartitionSet) -> _Part:
        """Return a copy of this part with the ``dropped`` partitions marked as replaced."""
        existing = set(
            map(tuple, self.partitions if self.partitioned_by else dropped.values)
        )
        removed = {
            ids for ids in existing if ids[: len(dropped.columns)] in dropped.values
        }
        return replace(
            self,
            partitions=sorted(existing - removed),
            lost=sorted({*map(tuple, self.lost), *removed}),
        )

    def without_files(self, files: FileSelection) -> _Part:
        """Return this part with the selected files excluded."""
        removed = self.own_files(files.chosen)
        return (
            replace(self, files=sorted(self.own_files(files.every) - removed))
            if removed
            else self
        )

    def own_files(self, urls: Collection[str]) -> set[str]:
        """Return the path suffixes of the ``urls`` that belong to this part."""
        split_urls = (
            unquote(url).rpartition(f"/{self.path.rpartition('/')[2]}") for url in urls
        )
        return {suffix for _, matched, suffix in split_urls if matched}


@dataclass(frozen=True)
class _TableMetadata:
    """A table's ``parts`` and the versions of its last change (``changed``) and last full overwrite (``rewrote``).

    ``touched`` maps each value of the first partition column to the version that last modified it.
    """

    parts: Sequence[_Part] = ()
    changed: int = 0
    rewrote: int = 0
    touched: Mapping[str, int] = field(default_factory=dict)

    def after(self, change: Change, new_part: _Part, version: int) -> _TableMetadata:
        """Return the metadata after ``change``, written to ``new_part``, is committed as ``version``."""
        if isinstance(change, Overwrite):
            return _TableMetadata([new_part], version, version)
        parts, affected_partitions = self.parts, list(new_part.partitions)
        if isinstance(change, ReplacePartitions):
            parts = [part.without(change.partitions) for part in parts]
            affected_partitions += change.partitions.values
        elif isinstance(change, RewriteFiles):
            parts = [part.without_files(change.files) for part in parts]
        partition_versions = {
            **self.touched,
            **{str(ids[0]): version for ids in affected_partitions},
        }
        return _TableMetadata(
            [*(part for part in parts if part.folders), new_part],
            version,
            self.rewrote,
            partition_versions,
        )


class LedgerStore:
    """One job's or stream's view of the ledger and report tables in a shared folder.

    A new store is initialized from the Parquet tables in ``seed``, which are read in place and never modified.
    Concurrent jobs each open their own store and use optimistic concurrency control: a commit succeeds unless another
    job has changed a table that it writes, or one in the read set of its ``snapshot``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, seed: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.version = 0
        seed_tables = LEDGER_TABLES.values() if seed is not None else ()
        self._tables = {
            table.name: _TableMetadata(
                [_Part(table_path(seed, table), table.schema.json())]
            )
            for table in seed_tables
        }
        self._progress: dict[str, Any] = {}
        self._last_ids: dict[str, int] = {}
        self._moving = RLock()
        self._manifests = Folder(spark, f"{self.folder}/_manifests")
        configure_file_listing(spark)
        self.catch_up()

    @property
    def ledger(self) -> Ledger:
        """The ledger at the store's current version. Later commits are not visible in it."""
        tables = self._tables

        def load_table(table: TableSpec) -> DataFrame:
            if table.name not in tables:
                return table.conform(self.spark.range(0))
            return self._read(
                [
                    replace(part, schema=table.schema.json())
                    for part in tables[table.name].parts
                ]
            )

        return Ledger(load_table)

    def snapshot(self, *read_set: TableSpec) -> Snapshot:
        """Refresh the store and return a snapshot whose ``read_set`` tables are checked for conflicts on commit."""
        with self._moving:
            self.catch_up()
            return Snapshot(
                self.version, self.ledger, [table.name for table in read_set]
            )

    def has_table(self, name: str) -> bool:
        """Return whether the table ``name`` exists."""
        return name in self._tables

    def table(self, name: str) -> DataFrame:
        """Read a committed table with all its stored columns."""
        return self._read(self._tables[name].parts)

    def rows_in(self, name: str, files: FileSelection) -> DataFrame:
        """Read only the selected files of a table."""
        return self._read(
            [
                replace(part, files=part.own_files(files.chosen))
                for part in self._tables[name].parts
            ]
        )

    def progress(self, job: str) -> Any:
        """Return the last progress committed by ``job``, or None."""
        return self._progress.get(job)

    def last_change(self, name: str) -> int:
        """Return the version that last changed a table, or 0."""
        return self._tables.get(name, _TableMetadata()).changed

    def changed_since(self, version: int, table_names: Collection[str]) -> bool:
        """Return whether a commit after ``version`` changed any of the given tables."""
        return any(self.last_change(name) > version for name in table_names)

    def budgets_changed_since(self, version: int) -> set[int] | None:
        """Return the ids of budgets whose lines changed after ``version``, or None if the table was overwritten."""
        metadata = self._tables.get(LINES.name, _TableMetadata())
        return (
            None
            if metadata.rewrote > version
            else {
                int(key)
                for key, last_version in metadata.touched.items()
                if last_version > version
            }
        )

    def catch_up(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        with self._moving:
            latest_name = self._manifests.last_name("[0-9]*.json")
            if latest_name and latest_name != _manifest_name(self.version):
                self._adopt(json.loads(self._manifests.read(latest_name)))

    def last_id(self, table: TableSpec) -> int:
        """Return the highest id of a table that is stored, allocated or referenced by a foreign key.

        Dangling references are included so that a new budget or journal is never linked to orphaned lines.
        """
        if table.name in self._last_ids:
            return self._last_ids[table.name]
        ledger = self.ledger
        used_id_dfs = [ledger.table(table).select(table.id_column)] + [
            ledger.table(child_table).select(column)
            for child_table in LEDGER_TABLES.values()
            for column, referenced_table in child_table.references.items()
            if referenced_table == table.name
        ]
        return (
            reduce(DataFrame.union, used_id_dfs)
            .selectExpr(f"greatest(max({table.id_column}), 0)")
            .first()[0]
        )

    def assign_ids(
        self, table: TableSpec, df: DataFrame, order: SortOrder = ()
    ) -> DataFrame:
        """Stage ``df`` and assign consecutive unused ids in the table's id column."""
        sliced_df, last_id = run_concurrently(
            self.spark,
            lambda: stage_sorted_slices(df, order),
            lambda: self.last_id(table),
        )
        numbered_df, row_count = number_slices(
            sliced_df, table.id_column, after=last_id
        )
        self._last_ids[table.name] = last_id + row_count
        return numbered_df.drop(*SLICE_COLUMNS)

    def mark_ids_used(self, table: TableSpec, through: int) -> None:
        """Advance the id high-water mark for callers that generate their own ids following ``last_id``."""
        self._last_ids[table.name] = max(through, self._last_ids.get(table.name, 0))

    def write_ahead(self, change: Change, keep: Sequence[str] = ()) -> PreparedChange:
        """Write a change's rows for a later commit, preserving their existing partitioning and order.

        For ledger tables, ``keep`` lists extra columns to retain.
        """
        return self._write(change, is_laid_out=True, keep=keep)

    def read_back(self, prepared: PreparedChange) -> DataFrame:
        """Read the rows of a prepared change, whether or not it has been committed."""
        return self._read([prepared.part])

    def commit(
        self,
        *changes: Change,
        progress: Mapping[str, Any] | None = None,
        verify: Callable[[dict[str, DataFrame]], None] | None = None,
        judged_by: Snapshot | None = None,
    ) -> int:
        """Write the changes (one per table), commit them atomically with job ``progress``, and return the new version.

        ``verify`` receives the updated tables and can raise to abort the commit. ``ConcurrentWrite`` is raised if
        another job has changed one of them, or a table in the read set of ``judged_by``, since that snapshot was
        taken. Without a snapshot, conflicts are checked against this store's current version.
        """
        table_names = [change.table for change in changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"A commit takes one change per table, not {table_names}")
        read_version, tables_to_check = (
            (judged_by.version, [*table_names, *judged_by.tables])
            if judged_by
            else (self.version, table_names)
        )
        prepared_changes = run_concurrently(
            self.spark, *(partial(self._write, change) for change in changes)
        )
        with self._moving:
            while not self.changed_since(read_version, tables_to_check):
                tables = dict(self._tables)
                for name, prepared in zip(table_names, prepared_changes, strict=True):
                    tables[name] = tables.get(name, _TableMetadata()).after(
                        prepared.change, prepared.part, self.version + 1
                    )
                if verify is not None:
                    verify(
                        {name: self._read(tables[name].parts) for name in table_names}
                    )
                if self._publish(tables, {**self._progress, **(progress or {})}):
                    return self.version
        self.catch_up()
        raise ConcurrentWrite(
            f"Another job has changed one of {tables_to_check} in {self.folder}"
        )

    def _publish(
        self, tables: dict[str, _TableMetadata], progress: dict[str, Any]
    ) -> bool:
        """Publish the next manifest. If another job published that version first, load it and return False."""
        name = _manifest_name(self.version + 1)
        manifest = {
            "version": self.version + 1,
            "tables": {table: asdict(metadata) for table, metadata in tables.items()},
            "progress": progress,
            "last_ids": {
                table: last_id
                for table, last_id in self._last_ids.items()
                if not self._is_new(tables.get(table))
            },
        }
        is_published = self._manifests.publish(name, json.dumps(manifest))
        self._adopt(
            manifest if is_published else json.loads(self._manifests.read(name))
        )
        return is_published

    def _adopt(self, manifest: dict[str, Any]) -> None:
        tables = {
            name: _TableMetadata(
                **metadata | {"parts": [_Part(**part) for part in metadata["parts"]]}
            )
            for name, metadata in manifest["tables"].items()
        }
        last_ids = {
            name: last_id
            for name, last_id in self._last_ids.items()
            if not self._is_new(tables.get(name))
        }
        last_ids |= {
            name: max(last_id, last_ids.get(name, 0))
            for name, last_id in manifest["last_ids"].items()
        }
        self.version, self._progress = manifest["version"], manifest["progress"]
        self._tables, self._last_ids = tables, last_ids

    def _is_new(self, metadata: _TableMetadata | None) -> bool:
        """Return whether a table was overwritten after this store's version, which invalidates its cached last id."""
        return metadata is not None and metadata.rewrote > self.version

    def _write(
        self, change: Change, is_laid_out: bool = False, keep: Sequence[str] = ()
    ) -> PreparedChange:
        if isinstance(change, PreparedChange):
            return change
        df = change.rows
        path = f"{self.folder}/{change.table}/{_WRITE_ID_COLUMN}={self.version + 1:06d}-{uuid.uuid4().hex}"
        if table := LEDGER_TABLES.get(change.table):
            df = table.with_derived(table.conform(df, keep))
            if table.clustered_by and isinstance(change, Overwrite | RewriteFiles):
                df = df.repartitionByRange(*table.clustered_by).sortWithinPartitions(
                    *table.clustered_by
                )
        part = _Part(path, df.schema.json(), change.file_format, dict(change.options))
        partition_cols = (
            LINE_PARTITION_COLUMNS
            if table is LINES
            else (
                change.partitions.columns
                if isinstance(change, ReplacePartitions)
                else ()
            )
        )
        if partition_cols and not is_laid_out:
            # Rebalance to limit the number of files per partition while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *partition_cols)
        df.write.save(
            path,
            part.file_format,
            partitionBy=partition_cols or None,
            **WRITE_OPTIONS,
            **part.options,
        )
        if partition_cols:
            part = replace(
                part,
                partitioned_by=partition_cols,
                partitions=Folder(self.spark, path).partition_ids(partition_cols),
            )
        return PreparedChange(change.table, change, part)

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        """Read and union ``parts``, using one scan per combination of base path, schema, format and options."""
        scan_groups = defaultdict(list)
        for part in parts:
            scan_groups[
                part.path.rpartition("/")[0],
                part.schema,
                part.file_format,
                json.dumps(part.options),
            ].append(part)
        scans = [
            self._scan(base_path, group)
            for (base_path, *_), group in scan_groups.items()
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)

    def _scan(self, base_path: str, parts: list[_Part]) -> DataFrame:
        first_part = parts[0]
        schema = StructType.fromJson(json.loads(first_part.schema))
        options = (
            {**first_part.options, "basePath": base_path}
            if first_part.partitioned_by
            else first_part.options
        )
        if len(parts) == 1 and any(first_part.files or ()):
            options = {
                **options,
                "basePath": first_part.path,
            }  # Seed tables may have partition columns in their paths.
        folders = [folder for part in parts for folder in part.folders]
        df = self.spark.read.load(
            folders, first_part.file_format, schema, **options
        ).to(schema.toNullable())
        if first_part.partitioned_by:
            return df
        # Seed budget lines have no partition folders to prune, so exclude replaced partitions with a row filter.
        for key_length in sorted({len(ids) for ids in first_part.lost}):
            replaced_partitions = frozenset(
                tuple(ids) for ids in first_part.lost if len(ids) == key_length
            )
            df = df.filter(
                ~PartitionSet(
                    LINE_PARTITION_COLUMNS[:key_length], replaced_partitions
                ).condition
            )
        return df


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"
