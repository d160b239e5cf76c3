"""Convert computed results into budget, budget line and journal records for storage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from closebook.errors import Refused
from closebook.operators.calendar import with_period_of_date
from closebook.plans.joins import skew_join
from closebook.plans.stripes import SaltBuckets
from closebook.run import Run
from closebook.schemas import (
    ACCOUNT_ID,
    BUDGET_ID,
    BUDGETS,
    CELL_KEY,
    CENTER_ID,
    JOURNAL_LINES,
    JOURNALS,
    LINE_PARTITION_COLUMNS,
    LINES,
    SERIES_KEY,
)

IMPORT_SOURCE = "BULK_IMPORT"
GROUP_CURRENCY = "USD"
POSTING_AUDIT_COLUMNS = ["status_code", "posted_by_user_id", "posted_date_time"]

_INHERITED_COLUMNS = [
    "budget_code",
    "budget_name",
    "scenario_type",
    "fiscal_year",
    "start_period_id",
    "end_period_id",
]


def build_derived_headers(
    source_budgets: DataFrame, run: Run, **overrides: Column
) -> DataFrame:
    """Build one DRAFT header per source budget, linked to its source and with no id assigned yet.

    ``overrides`` are expressions evaluated on the source row. They take precedence over inherited values.
    """
    columns = {
        **{name: col(name) for name in _INHERITED_COLUMNS},
        "base_budget_header_id": col(BUDGET_ID),
        "status_code": lit("DRAFT"),
        "version_number": lit(1),
        "created_date_time": run.timestamp,
        "modified_date_time": run.timestamp,
        **overrides,
    }
    return BUDGETS.conform(source_budgets.withColumns(columns).select(*columns))


def move_to_derived_budgets(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Reassign rows to the budget derived from their source, keeping the source id in ``base_budget_header_id``."""
    source_rows = df.withColumnRenamed(BUDGET_ID, "base_budget_header_id")
    return skew_join(
        source_rows,
        headers.select("base_budget_header_id", BUDGET_ID),
        ["base_budget_header_id"],
    )


def build_budget_lines(
    df: DataFrame, run: Run, extra_columns: Sequence[str] = (), **overrides: Column
) -> DataFrame:
    """Build budget lines from ``df``, retaining ``extra_columns``. Lines default to unadjusted and unallocated."""
    defaults = {
        "adjusted_amount": lit(0),
        "is_allocated": lit(False),
    } | _modified_audit_columns(run)
    return LINES.with_defaults(
        LINES.conform(df.withColumns(defaults | overrides), extra_columns)
    )


def build_imported_lines(accepted_rows: DataFrame, run: Run) -> DataFrame:
    """Build budget lines from accepted import rows, using the run id as the batch id. Notes are not stored."""
    return build_budget_lines(
        accepted_rows,
        run,
        adjusted_amount=expr("ifnull(adjusted_amount, 0)"),
        source_system=lit(IMPORT_SOURCE),
        source_reference=lit(run.run_id),
        import_batch_id=lit(run.run_id),
    )


def overwrite_cells(
    lines: DataFrame, updates: DataFrame, run: Run, buckets: SaltBuckets | None = None
) -> DataFrame:
    """Overwrite the planned lines in ``lines`` that match ``updates`` on the cell key.

    ``updates`` must have at most one accepted import row per cell. Allocation results are left unchanged. If
    ``buckets`` is given, the join's shuffle also partitions the lines for writing.
    """
    incoming = updates.selectExpr(
        *CELL_KEY,
        "struct(original_amount, ifnull(adjusted_amount, 0) AS adjusted_amount, spread_method_code) AS incoming",
    )
    assignments = {
        "original_amount": expr("incoming.original_amount"),
        "adjusted_amount": expr("incoming.adjusted_amount"),
        "final_amount": expr(
            "try_cast(incoming.original_amount + incoming.adjusted_amount AS DECIMAL(19, 4))"
        ),
        "spread_method_code": expr("incoming.spread_method_code"),
        "source_reference": lit(run.run_id),
    }
    is_overwritten = expr(f"incoming IS NOT NULL AND {LINES.business_key_scope}")
    if buckets is None:
        joined = skew_join(lines, incoming, CELL_KEY, "left")
    else:
        # Use a shuffle hash join, since each salt bucket's rows fit in a hash table.
        salted_incoming = buckets.deal(incoming, *SERIES_KEY).hint("shuffle_hash")
        joined = buckets.deal(lines, *SERIES_KEY).join(
            salted_incoming, [*CELL_KEY, "stripe"], "left"
        )
    return update_where(
        joined, is_overwritten, assignments | _modified_audit_columns(run)
    ).select(*lines.columns)


def assign_line_ids(cells: DataFrame, buckets: SaltBuckets, after_id: int) -> DataFrame:
    """Assign line ids to distinct cells, partitioning and sorting them for writing."""
    return buckets.number(
        buckets.deal(cells, *SERIES_KEY),
        LINES.id_column,
        [*LINE_PARTITION_COLUMNS, ACCOUNT_ID, CENTER_ID],
        after_id,
    )


def apply_allocations(
    lines: DataFrame, results: DataFrame, buckets: SaltBuckets, after_id: int, run: Run
) -> DataFrame:
    """Add a line for each allocation result and mark the source lines as allocated.

    A result shares its source line's budget and period, so a single shuffle into ``buckets`` co-locates the two.
    The join, the id assignment and the write all reuse that partitioning.
    """
    join_keys = [*LINE_PARTITION_COLUMNS, "stripe", "source_line_id"]
    sort_keys = [*join_keys, "allocation_rule_id", "target_position"]
    results_with_ids = buckets.number(
        buckets.deal(results, "source_line_id"), "new_id", sort_keys, after_id
    )
    result_struct = "struct(new_id, target_cost_center_id, allocated_amount, try_cast(share AS DECIMAL(8, 6)) AS share)"
    # A line has at most one result per rule target, and each salt bucket's results fit in a hash table.
    results_by_source = results_with_ids.groupBy(*join_keys).agg(
        expr(f"collect_list({result_struct}) AS results")
    )
    salted_lines = buckets.deal(lines, LINES.id_column).withColumn(
        "source_line_id", col(LINES.id_column)
    )
    exploded = (
        salted_lines.join(results_by_source.hint("shuffle_hash"), join_keys, "left")
        .withColumn("is_source", isnotnull("results"))
        .withColumn("result", expr("explode_outer(concat(results, array(NULL)))"))
    )
    allocation_columns = {
        **dict.fromkeys(set(LINES.columns) - {*CELL_KEY}, lit(None)),
        LINES.id_column: col("result.new_id"),
        CENTER_ID: col("result.target_cost_center_id"),
        "original_amount": col("result.allocated_amount"),
        "adjusted_amount": lit(0),
        "final_amount": col("result.allocated_amount"),
        "allocation_source_line_id": col(LINES.id_column),
        "allocation_percentage": col("result.share"),
        "source_system": lit("COST_ALLOCATION"),
        "source_reference": lit(run.run_id),
    }
    updated_lines = update_where(exploded, isnotnull("result"), allocation_columns)
    status_columns = {"is_allocated": lit(True)} | _modified_audit_columns(run)
    return update_where(updated_lines, col("is_source"), status_columns).select(
        *LINES.columns
    )


def build_elimination_journals(
    totals: DataFrame, periods: DataFrame, run: Run
) -> DataFrame:
    """Build DRAFT journal headers from each budget's ``journal_id``, ``posting_date`` and debit and credit totals."""
    journals = with_period_of_date(
        totals.withColumns(_prepared_audit_columns(run)), "posting_date", periods
    ).selectExpr(
        "*",
        _journal_number_expr("ICR"),
        "'ELIMINATION' AS journal_type",
        "dated_period_id AS fiscal_period_id",
        "'Intercompany reconciliation adjustment' AS description",
        "'DRAFT' AS status_code",
        "false AS is_auto_reverse",
        "false AS is_reversed",
    )
    return JOURNALS.conform(journals)


def build_journal_lines(entries: DataFrame, journals: DataFrame, run: Run) -> DataFrame:
    """Build journal lines by joining debit and credit entries to ``journals``, which must have one row per budget."""
    joined = skew_join(
        entries, journals.select(BUDGET_ID, JOURNALS.id_column), [BUDGET_ID]
    )
    metadata_columns = {
        "local_currency_code": lit(GROUP_CURRENCY),
        "created_date_time": run.timestamp,
    }
    return JOURNAL_LINES.conform(joined.withColumns(metadata_columns))


def build_reversal_journals(originals: DataFrame, run: Run) -> DataFrame:
    """Build DRAFT reversal headers. ``originals`` must include the new id, ``reversal_date`` and line totals."""
    dated_originals = originals.withColumns(
        {"posting_date": col("reversal_date"), **_prepared_audit_columns(run)}
    )
    journals = dated_originals.selectExpr(
        JOURNALS.id_column,
        _journal_number_expr("REV"),
        "journal_type",
        BUDGET_ID,
        "reversal_period_id AS fiscal_period_id",
        "posting_date",
        "concat('Reversal of journal ', reversed_from_journal_id) AS description",
        "'DRAFT' AS status_code",
        "source_entity_code",
        "target_entity_code",
        "false AS is_auto_reverse",
        "reversed_from_journal_id",
        "false AS is_reversed",
        "line_credits AS total_debits",
        "line_debits AS total_credits",
        *_prepared_audit_columns(run),
    )
    return JOURNALS.conform(journals)


def build_reversal_lines(lines: DataFrame, run: Run) -> DataFrame:
    """Copy journal lines to the journal identified by ``reversal_id``, swapping debits and credits."""
    assignments = {
        JOURNALS.id_column: col("reversal_id"),
        "debit_amount": col("credit_amount"),
        "credit_amount": col("debit_amount"),
        "created_date_time": run.timestamp,
    }
    return JOURNAL_LINES.conform(lines.withColumns(assignments))


def mark_reversed(journals: DataFrame, reversed_ids: DataFrame) -> DataFrame:
    """Set ``is_reversed`` on the journals listed in ``reversed_ids``, which must not contain duplicates."""
    joined = journals.join(
        reversed_ids.selectExpr("*", "true AS is_due"), JOURNALS.id_column, "left"
    )
    return update_where(joined, col("is_due"), {"is_reversed": lit(True)}).drop(
        "is_due"
    )


def mark_posted(journals: DataFrame, totals: DataFrame, run: Run) -> DataFrame:
    """Mark the journals listed in ``totals`` as posted by the run's user and update their header totals."""
    posted_totals = totals.selectExpr(
        JOURNALS.id_column, "struct(total_debits, total_credits) AS booked"
    )
    assignments = dict(
        zip(
            POSTING_AUDIT_COLUMNS,
            (lit("POSTED"), lit(run.user_id), run.timestamp),
            strict=True,
        )
    )
    assignments |= {
        name: col("booked")[name] for name in ("total_debits", "total_credits")
    }
    joined = journals.join(posted_totals, JOURNALS.id_column, "left")
    return update_where(joined, isnotnull("booked"), assignments).drop("booked")


def check_totals_overflow(journals: DataFrame, *total_columns: str) -> None:
    """Raise ``Refused`` if any journal total overflows the header's DECIMAL(19, 4) type."""
    overflow_condition = " OR ".join(
        f"try_cast({name} AS DECIMAL(19, 4)) IS NULL" for name in total_columns
    )
    if overflow_row := journals.filter(overflow_condition).first():
        raise Refused(
            f"A total of journal {overflow_row[JOURNALS.id_column]} is too large to store"
        )


def update_where(
    df: DataFrame, condition: Column, assignments: dict[str, Column]
) -> DataFrame:
    """Set columns in the rows that meet a condition, like SQL's ``UPDATE``."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def _modified_audit_columns(run: Run) -> dict[str, Column]:
    return {
        "last_modified_by_user_id": lit(run.user_id),
        "last_modified_date_time": run.timestamp,
    }


def _prepared_audit_columns(run: Run) -> dict[str, Column]:
    return {
        "prepared_by_user_id": lit(run.user_id),
        "prepared_date_time": run.timestamp,
    }


def _journal_number_expr(prefix: str) -> str:
    """Return the SQL expression for a journal number, suffixed with the base-36 journal id for uniqueness."""
    suffix = "right(lpad(conv(journal_id, 10, 36), 13, '0'), 8)"
    return f"concat_ws('-', '{prefix}', date_format(posting_date, 'yyyyMMdd'), {suffix}) AS journal_number"
