"""Post approved journals before a period close."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebook.operators import journals, posting
from closebook.operators.journals import JOURNAL
from closebook.plans.locating import build_key_range_filter
from closebook.plans.staging import stage
from closebook.run import Run
from closebook.schemas import (
    ACCOUNTS,
    BUDGETS,
    CENTERS,
    JOURNAL_LINES,
    JOURNALS,
    PERIOD_ID,
    PERIODS,
)
from closebook.sources.editing import rewrite_matching_files
from closebook.sources.store import Append, LedgerStore, retry_on_conflict

BLOCKED_JOURNALS = "journal_held_back"


def post_approved_journals(
    store: LedgerStore, period_id: int | None = None, run: Run | None = None
) -> DataFrame:
    """Post the APPROVED journals of one period, or of all periods, recording the run's user and timestamp.

    Posted journals get their totals from their lines. Journals that fail validation are left unchanged and logged
    with the reason in ``BLOCKED_JOURNALS``. Changes are committed atomically, and validation is retried if a period
    closes concurrently. The job fails if a total overflows its column. Returns each approved journal with its
    ``outcome`` and stored status.
    """
    run = run or Run()
    validated = retry_on_conflict(lambda: _validate_and_post(store, period_id, run))
    return validated.join(
        store.ledger.journals.select(JOURNAL, *posting.POSTING_AUDIT_COLUMNS), JOURNAL
    )


def _validate_and_post(
    store: LedgerStore, period_id: int | None, run: Run
) -> DataFrame:
    snapshot = store.snapshot(
        ACCOUNTS, BUDGETS, CENTERS, PERIODS, JOURNALS, JOURNAL_LINES
    )
    ledger = snapshot.ledger
    approved = ledger.journals.filter("status_code = 'APPROVED'")
    if period_id is not None:
        approved = approved.filter(col(PERIOD_ID) == period_id)
    pruned_ledger = ledger.with_table(
        JOURNAL_LINES,
        ledger.journal_lines.filter(build_key_range_filter(approved.select(JOURNAL))),
    )
    validated = stage(journals.validate_for_posting(approved, pruned_ledger))
    posted = validated.filter("outcome = 'POSTED'")
    posting.check_totals_overflow(posted, "total_debits", "total_credits")

    changes = rewrite_matching_files(
        store,
        JOURNALS,
        posted.select(JOURNAL),
        lambda df: posting.mark_posted(df, posted, run),
    )
    store.commit(
        *changes,
        Append(BLOCKED_JOURNALS, run.tag(validated.filter("outcome != 'POSTED'"))),
        judged_by=snapshot
    )
    return validated
