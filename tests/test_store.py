import pytest
from pyspark.errors import PySparkException

from closebook import ConcurrentWrite, LedgerStore
from closebook.plans.partitions import PartitionSet
from closebook.schemas import (
    BUDGET_ID,
    BUDGETS,
    JOURNALS,
    LINE_PARTITION_COLUMNS,
    LINES,
    PERIOD_ID,
)
from closebook.sources.store import Append, Overwrite, ReplacePartitions
from tests.comparing import get_formatted_plan
from tests.rows import budget, journal, journal_line, budget_line, values
from tests.watching import open_concurrent_store


def test_failed_commit_publishes_no_changes(spark, make_store):
    store = make_store()
    store.commit(Append("numbers", spark.range(2)), progress={"job": 1})
    failing_df = spark.range(1).selectExpr("id DIV 0 AS id")
    with pytest.raises(PySparkException):
        store.commit(
            Append("numbers", spark.range(2, 4)),
            Append("others", failing_df),
            progress={"job": 2},
        )

    for reader in (store, LedgerStore(spark, store.folder)):
        assert values(reader.table("numbers"), "id") == [0, 1]
        assert not reader.has_table("others")
        assert reader.progress("job") == 1


def test_concurrent_write_to_same_table_is_rejected(spark, make_store):
    first_writer = make_store()
    second_writer = LedgerStore(spark, first_writer.folder)
    first_writer.commit(Append("numbers", spark.range(1)))
    with pytest.raises(ConcurrentWrite):
        second_writer.commit(Append("numbers", spark.range(5)))
    assert LedgerStore(spark, first_writer.folder).table("numbers").count() == 1


def test_concurrent_writes_to_different_tables_succeed(spark, make_store):
    first_writer = make_store()
    second_writer = LedgerStore(spark, first_writer.folder)
    for batch_id in range(2):
        first_writer.commit(
            Append("numbers", spark.range(1)), progress={"first": batch_id}
        )
    second_writer.commit(Append("others", spark.range(5)), progress={"second": 7})
    reader = LedgerStore(spark, first_writer.folder)
    assert (reader.table("numbers").count(), reader.table("others").count()) == (2, 5)
    assert (reader.progress("first"), reader.progress("second")) == (1, 7)


@pytest.mark.parametrize("is_shared", [False, True])
def test_commit_succeeds_only_if_read_set_is_unchanged(spark, make_store, is_shared):
    store = make_store(budgets=[budget(1)])
    other_store = store if is_shared else open_concurrent_store(store)
    budgets_snapshot = store.snapshot(BUDGETS)
    journals_snapshot = store.snapshot(JOURNALS)
    other_store.commit(Overwrite(BUDGETS.name, other_store.ledger.budgets.limit(0)))
    with pytest.raises(ConcurrentWrite):
        store.commit(Append("numbers", spark.range(5)), judged_by=budgets_snapshot)
    assert (budgets_snapshot.ledger.budgets.count(), store.ledger.budgets.count()) == (
        1,
        0,
    )
    assert (
        store.commit(Append("numbers", spark.range(1)), judged_by=journals_snapshot)
        == 2
    )
    assert store.table("numbers").count() == 1


def test_ledger_snapshot_is_isolated_from_later_commits(make_store):
    store = make_store(budgets=[budget(1), budget(2)])
    ledger_before = store.ledger
    store.commit(
        Overwrite(BUDGETS.name, store.ledger.budgets.filter(f"{BUDGET_ID} = 1"))
    )
    assert (ledger_before.budgets.count(), store.ledger.budgets.count()) == (2, 1)


@pytest.mark.parametrize("is_written", [False, True])
@pytest.mark.parametrize("replaced", [2, 1001])
def test_replacing_budget_partitions_does_not_rewrite_other_partitions(
    spark, make_store, replaced, is_written
):
    store = make_store(
        lines=[budget_line(budget_id, 1, 1, 1, 5) for budget_id in (1, 2, 5000)]
    )
    if is_written:
        store.commit(Overwrite(LINES.name, store.ledger.lines))
    [unchanged_file] = values(
        store.ledger.lines.filter(f"{BUDGET_ID} = 5000"), "input_file_name()"
    )
    updated_df = store.ledger.lines.filter(f"{BUDGET_ID} = 1").replace(
        5, 10, "final_amount"
    )
    store.commit(
        ReplacePartitions(
            LINES.name,
            updated_df,
            PartitionSet.of(spark.range(1, replaced + 1).toDF(BUDGET_ID), BUDGET_ID),
        )
    )
    assert values(store.ledger.lines, BUDGET_ID, "final_amount") == [(1, 10), (5000, 5)]
    assert unchanged_file in store.ledger.lines.inputFiles()


def test_repeated_partition_replacement_keeps_single_scan_with_partition_pruning(
    spark, make_store
):
    store = make_store(
        lines=[budget_line(1, 1, 1, period_id, 0) for period_id in (-1, 2, 3)]
    )
    store.commit(Overwrite(LINES.name, store.ledger.lines))
    for period_id in (-1, 2, -1):
        updated_df = store.ledger.lines.filter(f"{PERIOD_ID} = {period_id}").replace(
            {0: 1, 1: 2}, subset="final_amount"
        )
        store.commit(
            ReplacePartitions(
                LINES.name,
                updated_df,
                PartitionSet.of(updated_df, *LINE_PARTITION_COLUMNS),
            )
        )
    lines_df = LedgerStore(spark, store.folder).ledger.lines
    assert values(lines_df, PERIOD_ID, "final_amount") == [(-1, 2), (2, 1), (3, 0)]
    assert len(lines_df.inputFiles()) == 3
    plan = get_formatted_plan(lines_df.filter(f"{PERIOD_ID} = 2"))
    assert plan.count("PartitionFilters: [isnotnull(fiscal_period_id") == 1
    assert "Join" not in plan and "Union" not in plan


def test_assign_ids_skips_dangling_references_and_previously_assigned_ids(
    spark, make_store
):
    store = make_store(journals=[journal(1)], journal_lines=[journal_line(70, 1, 0)])
    assert values(store.assign_ids(JOURNALS, spark.range(2)), "journal_id") == [71, 72]
    store.commit()
    assert values(
        LedgerStore(spark, store.folder).assign_ids(JOURNALS, spark.range(1)),
        "journal_id",
    ) == [73]
