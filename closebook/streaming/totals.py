"""Running totals over streams of budget lines and journals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from closebook.functions.money import total
from closebook.ledger import Ledger
from closebook.operators import reporting
from closebook.operators.intercompany import balances
from closebook.operators.journals import IS_PENDING, JOURNAL
from closebook.plans.partitions import PartitionSet, prune_partitions
from closebook.plans.sizing import repartition_by_input_size
from closebook.plans.staging import stage
from closebook.schemas import (
    ACCOUNTS,
    BUDGET_ID,
    BUDGETS,
    CELL_KEY,
    CENTERS,
    LINE_PARTITION_COLUMNS,
    PERIOD_ID,
    SERIES_KEY,
    TableSpec,
)
from closebook.sources.store import (
    Append,
    Change,
    LedgerStore,
    Overwrite,
    ReplacePartitions,
)
from closebook.streaming.sink import Trigger, build_upsert, commit_micro_batches

LIVE_SUMMARY = "live_budget_summary"
WAITING_CELLS = "summary_waiting_cell"
INTERCOMPANY_BALANCES = "intercompany_balance"
ARRIVED_TOTALS = "arrived_series_total"
PENDING_JOURNALS = "pending_journal"
PENDING_BY_PERIOD = "pending_journals_by_period"


def maintain_summary(
    lines: DataFrame, store: LedgerStore, trigger: Trigger = None
) -> StreamingQuery:
    """Incrementally update the labelled summary from a stream of new lines, rewriting only the affected partitions.

    The stored summary is the only aggregation state: each micro-batch adds its totals to those partitions.

    Cells with an ID missing from the master data are held in ``WAITING_CELLS``. The first batch after a master data
    change also merges the cells that now match and refreshes partitions with stale labels. After every batch, the
    summary therefore reflects all lines received so far and the current master data.
    """
    master_tables = reporting.SUMMARY_MASTER_TABLES

    def build_changes(batch_df: DataFrame, ledger: Ledger) -> list[Change]:
        cells = stage(
            reporting.aggregate_cell_totals(
                repartition_by_input_size(batch_df, *CELL_KEY)
            )
        )
        is_stale = _is_stale(store, WAITING_CELLS, master_tables)
        if is_stale:
            cells = cells.unionByName(store.table(WAITING_CELLS))
        partition_keys = reporting.with_labels(cells, ledger).select(
            *LINE_PARTITION_COLUMNS
        )
        if is_stale:
            partition_keys = partition_keys.union(
                reporting.find_periods_with_stale_labels(
                    store.table(LIVE_SUMMARY), ledger
                )
            )
        partitions = PartitionSet.of(partition_keys, *LINE_PARTITION_COLUMNS)
        totals = cells
        if store.has_table(LIVE_SUMMARY):
            totals = cells.union(
                store.table(LIVE_SUMMARY)
                .filter(partitions.condition)
                .select(*cells.columns)
            )
        flagged = reporting.flag_known_ids(totals if is_stale else cells, ledger)
        unmatched = flagged.filter("NOT is_known").drop("is_known")
        merged_totals = (
            cells if totals is cells else reporting.merge_cell_totals(totals)
        )
        return [
            ReplacePartitions(
                LIVE_SUMMARY, reporting.with_labels(merged_totals, ledger), partitions
            ),
            (
                Overwrite(WAITING_CELLS, reporting.merge_cell_totals(unmatched))
                if is_stale
                else Append(WAITING_CELLS, unmatched)
            ),
        ]

    amount_columns = [
        "original_amount",
        "adjusted_amount",
        "local_currency_amount",
        "reporting_currency_amount",
    ]
    return commit_micro_batches(
        lines.select(*CELL_KEY, *amount_columns),
        store,
        LIVE_SUMMARY,
        build_changes,
        trigger,
        master_tables,
    )


def maintain_intercompany_balances(
    lines: DataFrame, store: LedgerStore, trigger: Trigger = None
) -> StreamingQuery:
    """Incrementally update each entity's intercompany balances from a stream of new lines, for ``pair_balances``.

    Each micro-batch adds its totals to the balances of the affected budgets. Totals are also stored per budget, account
    and cost center, including unmatched IDs. The first batch after those master tables change recomputes all balances
    from these totals, so lines that arrive before their budget or cost center are not lost.
    """
    master_tables = (ACCOUNTS, BUDGETS, CENTERS)

    def build_changes(batch_df: DataFrame, ledger: Ledger) -> list[Change]:
        series_totals = stage(_sum_by_key(batch_df, SERIES_KEY))
        if _is_stale(store, INTERCOMPANY_BALANCES, master_tables):
            entries = balances.with_entity_and_partner(
                series_totals.unionByName(store.table(ARRIVED_TOTALS)), ledger
            )
            partitions = PartitionSet.of(store.table(INTERCOMPANY_BALANCES), BUDGET_ID)
        else:
            entries = balances.with_entity_and_partner(series_totals, ledger)
            partitions = PartitionSet.of(entries, BUDGET_ID)
            if store.has_table(INTERCOMPANY_BALANCES):
                existing_balances = store.table(INTERCOMPANY_BALANCES).filter(
                    partitions.condition
                )
                entries = entries.unionByName(
                    existing_balances, allowMissingColumns=True
                )
        updated = _sum_by_key(entries, [*balances.BALANCE_KEY, balances.PARTNER])
        return [
            Append(ARRIVED_TOTALS, series_totals),
            ReplacePartitions(INTERCOMPANY_BALANCES, updated, partitions),
        ]

    amounts = lines.selectExpr(
        *SERIES_KEY, "final_amount AS balance_amount", "1L AS line_count"
    )
    return commit_micro_batches(
        amounts, store, INTERCOMPANY_BALANCES, build_changes, trigger, master_tables
    )


def watch_pending_journals(
    journals: DataFrame,
    journal_lines: DataFrame,
    store: LedgerStore,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain counts of pending and unbalanced journals per period from the header and line streams.

    A line may arrive any time before or after its header, so a stream-stream join would have to keep
    every line in state. Aggregating the union of both streams needs only one state row per journal.
    """
    events = journals.selectExpr(
        JOURNAL, f"IF({IS_PENDING}, {PERIOD_ID}, NULL) AS pending_in"
    ).unionByName(
        journal_lines.select(JOURNAL, "debit_amount", "credit_amount"),
        allowMissingColumns=True,
    )
    journal_totals = events.groupBy(JOURNAL).agg(
        expr(f"max(pending_in) AS {PERIOD_ID}"),
        expr("count(debit_amount) AS line_count"),
        total("debit_amount").alias("debits"),
        total("credit_amount").alias("credits"),
    )

    def build_changes(batch_df: DataFrame, _ledger: Ledger) -> list[Change]:
        upsert = build_upsert(
            store,
            PENDING_JOURNALS,
            batch_df.filter(f"{PERIOD_ID} IS NOT NULL"),
            [JOURNAL],
            [PERIOD_ID],
        )
        period_totals = upsert.rows.groupBy(PERIOD_ID).agg(
            expr("count(*) AS pending_journals"),
            expr("sum(line_count) AS pending_lines"),
            total("debits").alias("pending_debits"),
            expr("count_if(debits != credits) AS unbalanced_journals"),
        )
        if store.has_table(PENDING_BY_PERIOD):
            period_totals = period_totals.unionByName(
                store.table(PENDING_BY_PERIOD).filter(~upsert.partitions.condition)
            )
        return [upsert, Overwrite(PENDING_BY_PERIOD, period_totals)]

    return commit_micro_batches(
        journal_totals, store, PENDING_JOURNALS, build_changes, trigger
    )


def _is_stale(
    store: LedgerStore, name: str, master_tables: Sequence[TableSpec]
) -> bool:
    """Return whether the table exists and any master table has changed since it was last written."""
    return store.has_table(name) and store.changed_since(
        store.last_change(name), [table.name for table in master_tables]
    )


def _sum_by_key(df: DataFrame, key_columns: list[str]) -> DataFrame:
    amount = total("balance_amount").alias("balance_amount")
    count = F.sum("line_count").alias("line_count")
    return df.groupBy(*key_columns).agg(amount, count)
