"""Draft reversals for auto-reversing journals, such as accruals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebook.operators import journals, posting
from closebook.operators.journals import JOURNAL
from closebook.plans.joins import skew_join
from closebook.plans.locating import build_key_range_filter
from closebook.plans.staging import stage
from closebook.run import Run
from closebook.schemas import JOURNAL_LINES, JOURNALS, PERIODS
from closebook.sources.editing import rewrite_matching_files
from closebook.sources.store import Append, Change, LedgerStore, retry_on_conflict

_ORIGINAL_JOURNAL_ID = "reversed_from_journal_id"


def reverse_due_journals(store: LedgerStore, run: Run | None = None) -> DataFrame:
    """Create a DRAFT reversal for each due journal in its reversal period, if that period is open.

    The drafts, their lines and the flags on the originals are committed atomically, so the job is idempotent.
    Only files containing an original journal are rewritten. The job fails if a total overflows its column.
    Returns each due journal with its ``outcome`` and the id, date, line count and totals of its stored reversal.
    """
    run = run or Run()

    def attempt_reversals() -> DataFrame:
        snapshot = store.snapshot(PERIODS)
        due = stage(
            journals.find_due_reversals(
                snapshot.ledger.journals, snapshot.ledger.periods
            )
        )
        if not (reversible := due.filter("outcome = 'REVERSED'")).isEmpty():
            store.commit(
                *_build_reversal_changes(store, reversible, run), judged_by=snapshot
            )
        return due

    due = retry_on_conflict(attempt_reversals)
    ledger = store.ledger
    drafts = ledger.journals.join(
        due.selectExpr(f"{JOURNAL} AS {_ORIGINAL_JOURNAL_ID}"),
        _ORIGINAL_JOURNAL_ID,
        "left_semi",
    )
    reversal_totals = journals.with_line_totals(
        drafts, _prune_lines_by_key_range(drafts, ledger.journal_lines)
    ).selectExpr(
        f"{_ORIGINAL_JOURNAL_ID} AS {JOURNAL}",
        f"{JOURNAL} AS reversal_journal_id",
        "posting_date",
        "line_count",
        "line_debits AS total_debits",
        "line_credits AS total_credits",
    )
    return due.select(JOURNAL, "reversal_period_id", "outcome").join(
        reversal_totals, JOURNAL, "left"
    )


def _build_reversal_changes(
    store: LedgerStore, reversible: DataFrame, run: Run
) -> list[Change]:
    lines = _prune_lines_by_key_range(reversible, store.ledger.journal_lines)
    original_ids = reversible.select(JOURNAL)
    headers_with_totals = journals.with_line_totals(reversible, lines).withColumn(
        _ORIGINAL_JOURNAL_ID, col(JOURNAL)
    )
    headers_with_ids = store.assign_ids(JOURNALS, headers_with_totals)
    posting.check_totals_overflow(
        headers_with_ids.withColumn(JOURNAL, col(_ORIGINAL_JOURNAL_ID)),
        "line_debits",
        "line_credits",
    )
    id_mapping = headers_with_ids.selectExpr(
        f"{_ORIGINAL_JOURNAL_ID} AS {JOURNAL}", f"{JOURNAL} AS reversal_id"
    )
    reversal_lines = store.assign_ids(
        JOURNAL_LINES,
        posting.build_reversal_lines(skew_join(lines, id_mapping, [JOURNAL]), run),
    )

    def apply_reversals(headers: DataFrame) -> DataFrame:
        return posting.mark_reversed(headers, original_ids).unionByName(
            posting.build_reversal_journals(headers_with_ids, run)
        )

    return [
        *rewrite_matching_files(store, JOURNALS, original_ids, apply_reversals),
        Append(JOURNAL_LINES.name, reversal_lines),
    ]


def _prune_lines_by_key_range(headers: DataFrame, lines: DataFrame) -> DataFrame:
    return lines.filter(build_key_range_filter(headers.select(JOURNAL)))
