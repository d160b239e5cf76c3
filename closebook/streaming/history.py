"""Maintain cost center version history (SCD Type 2) from a change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebook.ledger import Ledger
from closebook.operators import history
from closebook.operators.history import CHANGE_COLUMNS
from closebook.plans.locating import FileSelection, find_rows_with_source_file
from closebook.plans.staging import stage
from closebook.schemas import CENTER_ID
from closebook.sources.store import Append, Change, LedgerStore, RewriteFiles
from closebook.streaming.sink import Trigger, commit_micro_batches

TIMELINE = "cost_center_timeline"
ROWS_PER_FILE = 1024


def maintain_center_history(
    changes: DataFrame,
    store: LedgerStore,
    trigger: Trigger = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> StreamingQuery:
    """Maintain each cost center's version history, handling late, duplicate and out-of-order changes.

    Changes are deduplicated on ``change_id`` using streaming state. Each micro-batch reads the timelines of its cost
    centers, determines which versions to shorten, remove or insert, and rewrites only files with outdated versions.
    It therefore writes at most ``rows_per_file`` rows per changed version regardless of history size, and nothing if
    no version changes. Deletes are kept as tombstones, since one may mark the end of a late-arriving version.
    """
    options = {"maxRecordsPerFile": str(rows_per_file)}

    def build_batch_changes(batch_df: DataFrame, _ledger: Ledger) -> list[Change]:
        if not store.has_table(TIMELINE):
            return [
                Append(
                    TIMELINE,
                    _repartition_for_write(stage(history.build_timeline(batch_df))),
                    options=options,
                )
            ]
        timeline_df = store.table(TIMELINE)
        updates_df = stage(
            history.compute_timeline_updates(
                stage(
                    find_rows_with_source_file(timeline_df, batch_df.select(CENTER_ID))
                ),
                batch_df,
            )
        )
        if updates_df.isEmpty():
            return []
        outdated_df = updates_df.filter("is_outdated")
        added_df = updates_df.filter("NOT is_outdated").select(*timeline_df.columns)
        files_to_rewrite = FileSelection.of(timeline_df, outdated_df)
        unchanged_df = store.rows_in(TIMELINE, files_to_rewrite).join(
            outdated_df, "change_id", "left_anti"
        )
        return [
            RewriteFiles(
                TIMELINE,
                _repartition_for_write(added_df.unionByName(unchanged_df)),
                files_to_rewrite,
                options=options,
            )
        ]

    deduplicated_df = changes.select(*CHANGE_COLUMNS).dropDuplicates(["change_id"])
    return commit_micro_batches(
        deduplicated_df, store, TIMELINE, build_batch_changes, trigger
    )


def read_center_versions(store: LedgerStore) -> DataFrame:
    """Read the cost center versions committed so far by ``maintain_center_history``."""
    return history.get_versions(store.table(TIMELINE))


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Range-partition by cost center, separating current versions from closed ones, which only late changes modify."""
    sort_cols = [CENTER_ID, "changed_date_time"]
    current_and_closed_dfs = (
        df.filter("valid_to IS NULL"),
        df.filter("valid_to IS NOT NULL"),
    )
    return DataFrame.union(
        *(
            subset_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
            for subset_df in current_and_closed_dfs
        )
    )
