"""Copy-on-write updates and deletes that rewrite only the affected files of a stored table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from closebook.plans.joins import skew_join
from closebook.plans.locating import FileSelection, find_rows_with_source_file
from closebook.plans.staging import run_concurrently
from closebook.schemas import TableSpec
from closebook.sources.store import Change, LedgerStore, RewriteFiles


def rewrite_matching_files(
    store: LedgerStore,
    table: TableSpec,
    keys: DataFrame,
    edit: Callable[[DataFrame], DataFrame],
) -> list[Change]:
    """Build a change that applies ``edit`` to all rows in files containing any of ``keys``. Return ``[]`` if none match."""
    table_df = store.ledger.table(table)
    files = FileSelection.of(table_df, find_rows_with_source_file(table_df, keys))
    if not files.chosen:
        return []
    return [
        RewriteFiles(
            table.name,
            edit(store.rows_in(table.name, files).select(*table.columns)),
            files,
        )
    ]


def cascade_delete(
    store: LedgerStore, keys: DataFrame, *tables: TableSpec
) -> list[Change]:
    """Build the changes that delete rows matching ``keys`` from a parent table and its children. Keys must be distinct."""
    exclude_keys = partial(skew_join, table=keys, keys=keys.columns, how="left_anti")
    changes_per_table = run_concurrently(
        store.spark,
        *(
            partial(rewrite_matching_files, store, table, keys, exclude_keys)
            for table in tables
        )
    )
    return [change for changes in changes_per_table for change in changes]
