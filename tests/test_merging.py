"""Tests for the shuffles needed to upsert submissions into the stored lines and read them back."""

import re

from closebook.schemas import CENTER_ID, IMPORT_ROWS, PERIOD_ID
from closebook.sources.tables import read_table, stream_table
from closebook.streaming import imports
from tests.comparing import get_formatted_plan
from tests.rows import import_row, budget_line, period, make_company_tables, values
from tests.watching import capture_writes


def merge_one_row(spark, make_store, make_folder, tmp_path):
    lines = [
        budget_line(1, 4000, 100, 1, 1),
        budget_line(1, 4000, 110, 1, 2),
        budget_line(1, 4000, 100, 2, 3),
    ]
    store = make_store(
        **make_company_tables(periods=[period(1), period(2)], lines=lines)
    )
    input_dir = str(tmp_path / "inbox")
    read_table(
        spark, make_folder(import_rows=[import_row(4000, 100, 1, 9)]), IMPORT_ROWS
    ).write.parquet(input_dir)
    stream_df = stream_table(spark, input_dir, IMPORT_ROWS)
    imports.upsert_import_rows(
        stream_df, store, trigger={"availableNow": True}
    ).awaitTermination()
    return store


def test_merge_shuffles_stored_lines_once(
    spark, make_store, make_folder, tmp_path, like_a_cluster
):
    with capture_writes(spark) as written_dfs:
        store = merge_one_row(spark, make_store, make_folder, tmp_path)
    assert values(store.ledger.lines, PERIOD_ID, CENTER_ID, "final_amount") == [
        (1, 100, 9),
        (1, 110, 2),
        (2, 100, 3),
    ]
    [plan] = [
        get_formatted_plan(df) for df in written_dfs if "is_allocated" in df.columns
    ]
    # One shuffle each for the stored lines, the updates and the inserts.
    assert len(re.findall(r"\) Exchange", plan)) == 3 and not re.search(
        "ENSURE_REQUIREMENTS|REBALANCE", plan
    )


def test_read_merged_cells_shuffles_lines_once(
    spark, make_store, make_folder, tmp_path, like_a_cluster
):
    cells_df = imports.read_merged_cells(
        merge_one_row(spark, make_store, make_folder, tmp_path)
    )
    # One shuffle for the lines and one for the deduplicated import rows.
    assert len(re.findall(r"\) Exchange", get_formatted_plan(cells_df))) == 2
    assert values(cells_df, PERIOD_ID, CENTER_ID, "original_amount", "was_stored") == [
        (1, 100, 9, True)
    ]
