"""Streaming validation and upsert of budget submissions.

Each row is validated once, against the master data current when its micro-batch is committed. A stream can therefore
keep running while periods are closed and cost centers reorganised: no row is written to a closed period, even by an
in-flight batch.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from closebook.functions.money import total
from closebook.jobs.lines import upsert_lines
from closebook.ledger import Ledger
from closebook.operators import validation
from closebook.operators.validation import (
    DuplicateStrategy,
    ImportPolicy,
    ValidationMode,
)
from closebook.plans.joins import skew_join
from closebook.plans.partitions import prune_partitions
from closebook.plans.staging import stage
from closebook.run import Run
from closebook.schemas import (
    ACCOUNT_ID,
    CELL_KEY,
    CENTER_ID,
    LINE_PARTITION_COLUMNS,
    LINES,
    PERIOD_ID,
)
from closebook.sources import files
from closebook.sources.store import Append, Change, LedgerStore
from closebook.streaming.sink import Trigger, build_upsert, commit_micro_batches

ACCEPTED_LINES = "import_accepted_line"
QUARANTINED_LINES = "import_quarantined_line"
ACCEPTED_ROWS = "import_accepted_row"
QUARANTINED_ROWS = "import_quarantined_row"
MERGED_CELLS = "import_merged_cell"


def validate_file_stream(
    lines: DataFrame,
    store: LedgerStore,
    layouts: Mapping[str, files.Layout] = files.LAYOUTS,
    strictness: ValidationMode = ValidationMode.STRICT,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Validate each file line independently, appending valid lines to a staging table and quarantining the rest."""
    null_id_exprs = [
        f"bigint(NULL) AS {name}" for name in (ACCOUNT_ID, CENTER_ID, PERIOD_ID)
    ]
    parsed = files.parse_lines(lines, layouts).selectExpr("*", *null_id_exprs)
    policy = ImportPolicy(strictness)

    def build_changes(batch_df: DataFrame, ledger: Ledger) -> list[Change]:
        validated = validation.apply_row_rules(batch_df, ledger, policy)
        quarantined = validation.with_validation_messages(
            validated.filter("is_malformed OR is_rejected")
        ).selectExpr(
            *lines.columns,
            "IF(is_malformed, 'MALFORMED', 'REJECTED') AS outcome",
            "IF(is_malformed, 'The line does not fit its layout', validation_errors) AS reason",
        )
        accepted = validated.filter("NOT is_malformed AND NOT is_rejected").drop(
            "line_text", "is_malformed", "is_rejected"
        )
        return [
            Append(ACCEPTED_LINES, accepted),
            Append(QUARANTINED_LINES, quarantined),
        ]

    return commit_micro_batches(
        parsed, store, "screen_files", build_changes, trigger, validation.MASTER_TABLES
    )


def read_validation_counts(store: LedgerStore) -> DataFrame:
    """Return per-file counts of the malformed, rejected and accepted lines recorded by ``validate_file_stream``."""
    accepted = store.table(ACCEPTED_LINES).selectExpr(
        "file_name",
        "'ACCEPTED' AS outcome",
        "original_amount + ifnull(adjusted_amount, 0) AS amount",
    )
    outcomes = ("MALFORMED", "REJECTED", "ACCEPTED")
    return (
        accepted.unionByName(
            store.table(QUARANTINED_LINES).select("file_name", "outcome"),
            allowMissingColumns=True,
        )
        .groupBy("file_name")
        .agg(
            *(
                expr(f"count_if(outcome = '{outcome}') AS {outcome.lower()}_lines")
                for outcome in outcomes
            ),
            total("amount").alias("accepted_amount"),
        )
    )


def upsert_import_rows(
    rows: DataFrame,
    store: LedgerStore,
    strictness: ValidationMode = ValidationMode.STRICT,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Upsert a stream of import rows into the budget lines, keeping the highest ``row_id`` per cell.

    ``MERGED_CELLS`` tracks the latest row for each cell so that out-of-order rows can be detected.
    Each micro-batch reads and rewrites only the affected partitions.
    """
    policy = ImportPolicy(strictness, DuplicateStrategy.UPDATE)

    def build_changes(batch_df: DataFrame, ledger: Ledger) -> list[Change]:
        run = Run()
        validated = stage(validation.apply_row_rules(batch_df, ledger, policy))
        accepted = validated.filter("NOT is_rejected")
        rejected = validated.filter("is_rejected").drop("is_rejected")
        latest_rows = store.assign_ids(
            LINES, _get_latest_rows_per_cell(accepted, store)
        )
        return [
            upsert_lines(store, ledger.lines, latest_rows, run),
            build_upsert(
                store,
                MERGED_CELLS,
                latest_rows.select(*CELL_KEY, "row_id", "was_stored"),
                CELL_KEY,
                LINE_PARTITION_COLUMNS,
            ),
            Append(ACCEPTED_ROWS, accepted.select("row_id", *CELL_KEY)),
            Append(
                QUARANTINED_ROWS,
                validation.with_validation_messages(
                    validation.with_error_codes(rejected, policy)
                ),
            ),
        ]

    return commit_micro_batches(
        rows, store, "merge_rows", build_changes, trigger, validation.MASTER_TABLES
    )


def read_merged_cells(store: LedgerStore) -> DataFrame:
    """Return each cell written by ``upsert_import_rows``: its latest row ID, values and whether it already existed."""
    value_columns = ["original_amount", "adjusted_amount", "spread_method_code"]
    return _with_stored_values(store, value_columns).select(
        *CELL_KEY, "row_id", *value_columns, "was_stored"
    )


def read_row_outcomes(store: LedgerStore) -> DataFrame:
    """Return the outcome of each row processed by ``upsert_import_rows``, for reporting back to the submitter.

    A row is REJECTED with its ``error_codes``, STORED with the ``final_amount`` of its cell, or SUPERSEDED.
    """
    stored = _with_stored_values(store, ["final_amount"]).selectExpr(
        "row_id", "final_amount", "'STORED' AS outcome"
    )
    accepted = skew_join(store.table(ACCEPTED_ROWS), stored, ["row_id"], "left").fillna(
        "SUPERSEDED", ["outcome"]
    )
    rejected = store.table(QUARANTINED_ROWS).selectExpr(
        "row_id", *CELL_KEY, "'REJECTED' AS outcome", "error_codes"
    )
    return rejected.unionByName(accepted, allowMissingColumns=True)


def _with_stored_values(store: LedgerStore, value_columns: list[str]) -> DataFrame:
    merged = store.table(MERGED_CELLS)
    lines = prune_partitions(
        store.ledger.lines, merged, *LINE_PARTITION_COLUMNS
    ).filter(LINES.business_key_scope)
    return merged.join(lines.select(*CELL_KEY, *value_columns), CELL_KEY).distinct()


def _get_latest_rows_per_cell(accepted: DataFrame, store: LedgerStore) -> DataFrame:
    """Return the latest accepted row per cell, skipping rows already superseded by a previous batch."""
    latest = (
        accepted.groupBy(*CELL_KEY)
        .agg(
            expr(
                "max(struct(row_id, original_amount, adjusted_amount, spread_method_code)) AS latest"
            )
        )
        .select(*CELL_KEY, "latest.*")
    )
    pruned_lines = prune_partitions(
        store.ledger.lines, accepted, *LINE_PARTITION_COLUMNS
    )
    existing_cells = validation.find_existing_cells(pruned_lines, latest).selectExpr(
        "*", "true AS is_stored"
    )
    candidates = latest.join(existing_cells, CELL_KEY, "left").fillna(
        False, ["is_stored"]
    )
    if not store.has_table(MERGED_CELLS):
        return candidates.selectExpr("*", "is_stored AS was_stored")
    merged_cells = prune_partitions(
        store.table(MERGED_CELLS), accepted, *LINE_PARTITION_COLUMNS
    )
    return (
        candidates.join(
            merged_cells.withColumnRenamed("row_id", "merged_row_id"), CELL_KEY, "left"
        )
        .filter("merged_row_id IS NULL OR merged_row_id < row_id")
        .selectExpr(*candidates.columns, "ifnull(was_stored, is_stored) AS was_stored")
    )
