"""Reconcile intercompany balances, draft adjustments and write the detailed report."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date

from closebook.functions.money import total
from closebook.functions.text import split_list
from closebook.ledger import Ledger
from closebook.operators import posting
from closebook.operators.intercompany import balances, matching
from closebook.operators.intercompany.balances import Tolerance
from closebook.operators.intercompany.totals import compute_exposure
from closebook.plans.partitions import PartitionSet
from closebook.plans.staging import run_concurrently, stage
from closebook.run import Run
from closebook.schemas import BUDGET_ID, JOURNAL_LINES, JOURNALS, MONEY
from closebook.sources.store import Append, Change, LedgerStore, ReplacePartitions

SUMMARY = "reconciliation_summary"
EXPOSURE = "reconciliation_exposure"
DOCUMENTS = "reconciliation_report"
HEADERS = "reconciliation_report_header"

# Maps report header columns to XML names. A leading "_" marks an attribute.
_HEADER_NAMES = {
    BUDGET_ID: "_BudgetID",
    "reconciliation_id": "_ReconciliationID",
    "reconciliation_date": "_Date",
    "tolerance_amount": "_ToleranceAmount",
    "tolerance_percent": "_TolerancePercent",
    "total_pairs": "TotalPairs",
    "reconciled_pairs": "ReconciledPairs",
    "unreconciled_pairs": "UnreconciledPairs",
    "total_variance": "TotalVariance",
    "out_of_tolerance_variance": "OutOfToleranceVariance",
    "unreconciled_variance": "UnreconciledVariance",
}

# Entity codes as a collection or comma-separated string, or a DataFrame mapping cost centers to entities.
Entities = Collection[str] | str | DataFrame | None


@dataclass(frozen=True)
class Reconciliation:
    """Intercompany ``pairs``, their per-budget ``summary``, and optional adjusting ``journals`` and ``journal_lines``."""

    pairs: DataFrame
    summary: DataFrame
    journals: DataFrame | None = None
    journal_lines: DataFrame | None = None

    def changes(self, run: Run) -> list[Change]:
        """Return the changes that append the summary and any draft journals to a store."""
        drafts = {JOURNALS.name: self.journals, JOURNAL_LINES.name: self.journal_lines}
        appends = [Append(name, df) for name, df in drafts.items() if df is not None]
        return [Append(SUMMARY, run.tag(self.summary), "json"), *appends]


def reconcile(
    store: LedgerStore,
    budget_ids: Collection[int] | None = None,
    posting_date: date | None = None,
    entities: Entities = None,
    tolerance: Tolerance = Tolerance(),
    *,
    adjust: bool = False,
    trust_line_matches: bool = False,
    run: Run | None = None,
) -> Reconciliation:
    """Reconcile the given budgets (all by default) and commit a summary. Raises ``Refused`` for an unknown budget.

    With ``adjust``, each budget that has unreconciled pairs gets one DRAFT elimination journal. With
    ``trust_line_matches``, a pair whose lines match fully or partially does not count as unreconciled.
    """
    run = run or Run()
    ledger = store.ledger.for_budgets(budget_ids)
    mapping = _entity_mapping(ledger, entities)
    pairs = balances.compute_ledger_pairs(ledger, mapping, tolerance)
    if trust_line_matches:
        graded = matching.grade_pairs(
            stage(balances.get_intercompany_lines(ledger, mapping)), pairs, tolerance
        )
        pairs = graded.withColumn("pair_status", col("detail_status")).select(
            *pairs.columns
        )
    reconciliation = compute_reconciliation(ledger, pairs)
    if adjust:
        reconciliation = with_adjustments(
            store, reconciliation, mapping, posting_date or run.day, run
        )
    store.commit(*reconciliation.changes(run))
    return reconciliation


def compute_reconciliation(ledger: Ledger, pairs: DataFrame) -> Reconciliation:
    """Materialize the pairs and summarize them per budget, without committing."""
    pairs = stage(pairs)
    return Reconciliation(pairs, balances.summary(ledger.budgets, pairs))


def with_adjustments(
    store: LedgerStore,
    reconciliation: Reconciliation,
    entities: DataFrame,
    posting_date: date,
    run: Run,
) -> Reconciliation:
    """Add the required elimination journals to a reconciliation and assign their ids, without committing."""
    adjustments = balances.build_adjustment_lines(reconciliation.pairs, entities)
    totals = adjustments.groupBy(BUDGET_ID).agg(
        total("debit_amount").alias("total_debits"),
        total("credit_amount").alias("total_credits"),
        lit(posting_date).alias("posting_date"),
    )
    totals_with_ids, adjustments_with_ids = run_concurrently(
        store.spark,
        lambda: store.assign_ids(JOURNALS, totals),
        lambda: store.assign_ids(JOURNAL_LINES, adjustments),
    )
    journals = posting.build_elimination_journals(
        totals_with_ids, store.ledger.periods, run
    )
    journal_lines = posting.build_journal_lines(
        adjustments_with_ids, totals_with_ids, run
    )
    return replace(reconciliation, journals=journals, journal_lines=journal_lines)


def write_report(
    store: LedgerStore,
    budget_ids: Collection[int] | None = None,
    entities: Entities = None,
    tolerance: Tolerance = Tolerance(),
    run: Run | None = None,
    report_date: date | None = None,
) -> DataFrame:
    """Write the pairs and their line matches as XML, and append the summary and per-entity exposure.

    Each budget gets a header with the run id, report date (the run date by default), tolerances and statistics.
    A report overwrites the previous one for the same budget; reports for other budgets are unchanged.
    Returns the graded pairs ranked by severity, each with the ``match_count`` read back from the written documents.
    """
    run = run or Run()
    ledger = store.ledger.for_budgets(budget_ids)
    mapping = _entity_mapping(ledger, entities)
    lines = stage(balances.get_intercompany_lines(ledger, mapping))
    pairs = stage(
        balances.pair_balances(balances.compute_entity_balances(lines), tolerance)
    )
    ranked, matches, exposure = run_concurrently(
        store.spark,
        lambda: matching.rank_by_severity(
            matching.grade_pairs(lines, pairs, tolerance), ledger.accounts
        ),
        lambda: matching.find_closest_matches(lines, pairs, tolerance),
        lambda: compute_exposure(
            balances.get_budget_entities(ledger, mapping),
            balances.compute_entity_balances(lines),
        ),
    )
    metadata_columns = {
        "reconciliation_id": lit(run.run_id),
        "reconciliation_date": lit(
            str(report_date or run.day)
        ),  # Spark would write a date attribute as a number.
        "tolerance_amount": lit(tolerance.amount).cast(MONEY),
        "tolerance_percent": lit(tolerance.share).try_cast("decimal(5, 4)"),
    }
    headers = (
        matching.compute_report_statistics(ledger.budgets, ranked)
        .withColumns(metadata_columns)
        .select(*_HEADER_NAMES)
    )
    xml_options = {"rootTag": "IntercompanyReconciliation", "rowTag": "Pair"}
    xml_headers = headers.toDF(*_HEADER_NAMES.values()).withColumn(
        BUDGET_ID, col("_BudgetID")
    )
    partitions = PartitionSet.of(ledger.budgets, BUDGET_ID)
    documents = store.write_ahead(
        ReplacePartitions(
            DOCUMENTS,
            matching.build_report_documents(ranked, matches),
            partitions,
            "xml",
            xml_options,
        )
    )
    store.commit(
        ReplacePartitions(
            HEADERS, xml_headers, partitions, "xml", xml_options | {"rowTag": "Header"}
        ),
        documents,
        Append(SUMMARY, run.tag(balances.summary(ledger.budgets, pairs)), "json"),
        Append(EXPOSURE, run.tag(exposure), "json"),
    )
    match_counts = (
        store.read_back(documents)
        .groupBy(BUDGET_ID, col("_Rank").alias("report_rank"))
        .agg(expr("sum(array_size(Match)) AS match_count"))
    )
    return ranked.join(match_counts, [BUDGET_ID, "report_rank"], "left")


def read_report_headers(store: LedgerStore) -> DataFrame:
    """Read the header of each budget's latest report."""
    headers = store.table(HEADERS).select(*_HEADER_NAMES.values()).toDF(*_HEADER_NAMES)
    return headers.withColumn("reconciliation_date", to_date("reconciliation_date"))


def _entity_mapping(ledger: Ledger, entities: Entities) -> DataFrame:
    if isinstance(entities, DataFrame):
        return entities
    return balances.map_centers_to_entities(
        ledger.centers, split_list(entities) if isinstance(entities, str) else entities
    )
