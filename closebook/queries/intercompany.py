"""Intercompany reconciliation queries for all budgets."""

from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from closebook.functions.money import zero_if_null
from closebook.functions.text import split_list
from closebook.jobs import reconciliation
from closebook.ledger import Ledger
from closebook.operators.intercompany import balances, matching, totals
from closebook.operators.intercompany.balances import PAIR_KEY, Tolerance
from closebook.operators.journals import JOURNAL
from closebook.plans.joins import skew_join
from closebook.plans.staging import run_concurrently, stage
from closebook.queries.common import create_store, create_reporting_run
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, CENTER_ID, MONEY, PERIOD_ID

SUBGROUP_ENTITY_CODES = "ARV, BOK,,CYL ,ARV"
REVIEWED_TOLERANCES = (Decimal("0.01"), Decimal(1), Decimal(1000))

_MATCH_COLUMNS = [
    "source_line_id",
    "entity2_code",
    "target_line_id",
    "match_type",
    "difference_amount",
    "match_score",
    "match_details",
]


def reconcile_intercompany(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft an adjustment journal for each unreconciled budget and return the journal lines."""
    result = reconciliation.reconcile(
        create_store(spark, data_dir, "reconciliation"),
        adjust=True,
        run=create_reporting_run(),
    )
    return skew_join(
        result.journal_lines, result.journals.drop("description"), [JOURNAL]
    ).select(
        BUDGET_ID,
        "line_number",
        ACCOUNT_ID,
        CENTER_ID,
        *(zero_if_null(name).alias(name) for name in ("debit_amount", "credit_amount")),
        "description",
        PERIOD_ID,
        *(zero_if_null(name).alias(name) for name in ("total_debits", "total_credits")),
        expr("total_debits = total_credits AS is_balanced"),
        "journal_number",
    )


def reconcile_listed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance pairs for a subgroup of entities, parsed from a raw comma-separated list."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return balances.compute_ledger_pairs(
        ledger,
        balances.map_centers_to_entities(
            ledger.centers, split_list(SUBGROUP_ENTITY_CODES)
        ),
    )


def entity_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balances per entity and intercompany account for counterparty confirmation."""
    return balances.compute_ledger_balances(Ledger.from_parquet(spark, data_dir))


def intercompany_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each balance with other entities' balances on its partner account and apply the tolerance check."""
    return balances.compute_ledger_pairs(Ledger.from_parquet(spark, data_dir))


def intercompany_line_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest offsetting counterparty line for each intercompany line."""
    return matching.find_closest_matches(
        *_load_lines_and_pairs(spark, data_dir)
    ).select(*_MATCH_COLUMNS)


def intercompany_account_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest offsetting line anywhere on the partner account to detect postings to the wrong period or entity."""
    return matching.find_closest_on_partner_account(
        stage(balances.get_intercompany_lines(Ledger.from_parquet(spark, data_dir)))
    )


def intercompany_pair_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line match counts, match status and hash of each pair."""
    return matching.grade_pairs(*_load_lines_and_pairs(spark, data_dir)).select(
        *PAIR_KEY,
        "exact_matches",
        "tolerance_matches",
        "partial_matches",
        "unmatched_lines",
        "detail_status",
        "pair_hash",
    )


def intercompany_tolerance_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching line combinations per budget at three candidate tolerances, to help choose one."""
    lines, pairs = _load_lines_and_pairs(spark, data_dir)

    def count_matches(tolerance: Decimal) -> DataFrame:
        counts = (
            F.sum(name).alias(name)
            for name in ("exact_matches", "tolerance_matches", "partial_matches")
        )
        graded_pairs = matching.grade_pairs(lines, pairs, Tolerance(tolerance))
        return graded_pairs.groupBy(
            BUDGET_ID, lit(tolerance).cast(MONEY).alias("tolerance_amount")
        ).agg(*counts)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(count_matches, tolerance) for tolerance in REVIEWED_TOLERANCES),
        ),
    )


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reconciled and unreconciled pairs and their variances per budget."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return totals.summary(ledger.budgets, balances.compute_ledger_balances(ledger))


def entity_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pair count and variance per budget and entity."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return totals.compute_exposure(
        balances.get_budget_entities(ledger), balances.compute_ledger_balances(ledger)
    )


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pairs and their line matches as XML and return the pairs ranked by priority."""
    ranked_pairs = reconciliation.write_report(
        create_store(spark, data_dir, "reconciliation"), run=create_reporting_run()
    )
    return ranked_pairs.select(
        *PAIR_KEY,
        "report_rank",
        "account_number",
        "detail_status",
        "variance_amount",
        "match_count",
    )


def reconciliation_report_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and read back each budget's header: run, date, tolerances and statistics."""
    store = create_store(spark, data_dir, "reconciliation")
    reconciliation.write_report(store, run=create_reporting_run())
    return reconciliation.read_report_headers(store)


def _load_lines_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = stage(balances.get_intercompany_lines(Ledger.from_parquet(spark, data_dir)))
    return lines, stage(balances.pair_balances(balances.compute_entity_balances(lines)))
