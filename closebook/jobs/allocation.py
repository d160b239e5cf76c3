"""Post cost allocations to their budgets."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from closebook.errors import Refused
from closebook.jobs.lines import StagedLines, write_lines
from closebook.ledger import Ledger
from closebook.operators import posting
from closebook.operators.allocation import amounts, rules
from closebook.operators.allocation.amounts import Allocation
from closebook.operators.allocation.targets import RULE
from closebook.plans.joins import skew_join
from closebook.plans.staging import run_concurrently, stage
from closebook.plans.stripes import SaltBuckets
from closebook.run import Run
from closebook.schemas import LINE_PARTITION_COLUMNS, LINES, PERIOD_ID
from closebook.sources.store import Append, Change, LedgerStore, ReplacePartitions

WARNINGS = "allocation_warning"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedAllocation:
    """The ``lines`` and ``warnings`` of an allocation, written but not yet committed."""

    lines: StagedLines
    warnings: Change

    @property
    def changes(self) -> list[Change]:
        """The store changes to commit for this allocation."""
        return [self.lines.written, self.warnings]


def allocate_costs(
    store: LedgerStore,
    budget_ids: Collection[int] | None = None,
    rule_ids: Collection[int] | None = None,
    period_id: int | None = None,
    dry_run: bool = False,
    run: Run | None = None,
) -> Allocation:
    """Run the active rules and post each result as a new line. ``None`` selects all budgets, rules or periods.

    The new lines and the flags on their source lines are committed atomically. A source line keeps its amount
    but is never reallocated. Raises ``Refused`` if a budget is unknown or ``rule_ids`` has no active rule.
    """
    run = run or Run()
    ledger = _filter_ledger(store.ledger, budget_ids, period_id)
    allocation = _allocate(ledger, rule_ids, run)
    if not dry_run:
        store.commit(*_write(store, ledger, allocation, run).changes)
    return allocation


def allocate_in_waves(
    store: LedgerStore,
    budget_ids: Collection[int] | None = None,
    rule_ids: Collection[int] | None = None,
    period_id: int | None = None,
    max_waves: int = rules.DEFAULT_MAX_WAVES,
    run: Run | None = None,
) -> DataFrame:
    """Allocate like ``allocate_costs``, but run a rule only after its prerequisite has produced a result.

    Source lines are selected up front, so allocated amounts do not cascade. A rule's results therefore
    do not depend on its wave, and one pass over the lines covers all waves. Returns every active rule
    with its ``wave`` (null if it never ran) and its posted totals.
    """
    run = run or Run()
    ledger = _filter_ledger(store.ledger, budget_ids, period_id)
    allocation = _allocate(ledger, rule_ids, run)
    totals_df = stage(amounts.compute_rule_totals(allocation.results))
    waves_df = rules.assign_waves(allocation.rules, totals_df)
    if not waves_df.filter(col("wave") >= max_waves).isEmpty():
        _log.warning(
            "The limit of %d waves was reached. Rules that wait on the last wave did not run.",
            max_waves,
        )
    executed_rules_df = stage(waves_df.filter(col("wave") <= max_waves))
    allocation_to_post = replace(
        allocation,
        results=skew_join(
            allocation.results, executed_rules_df.select(RULE), [RULE], "left_semi"
        ),
    )
    store.commit(*_write(store, ledger, allocation_to_post, run).changes)
    return (
        allocation.rules.select(RULE)
        .join(executed_rules_df.join(totals_df, RULE, "left"), RULE, "left")
        .fillna(0, ["result_count", "allocated_amount"])
    )


def prepare(
    store: LedgerStore,
    budget_ids: Collection[int] | None,
    period_id: int | None,
    run: Run,
) -> StagedAllocation:
    """Run all active rules and stage their results without committing."""
    ledger = _filter_ledger(store.ledger, budget_ids, period_id)
    return _write(store, ledger, _allocate(ledger, None, run), run)


def _write(
    store: LedgerStore, ledger: Ledger, allocation: Allocation, run: Run
) -> StagedAllocation:
    """Stage the affected budget and period partitions, shuffling and writing existing and new lines only once."""
    salt_buckets, last_id, warnings = run_concurrently(
        store.spark,
        lambda: _plan_stripes(ledger, allocation),
        lambda: store.last_id(LINES),
        lambda: store.write_ahead(
            Append(WARNINGS, run.tag(amounts.warnings(allocation)), "json")
        ),
    )
    affected_partitions = salt_buckets.partitions
    lines_df = posting.apply_allocations(
        ledger.lines.filter(affected_partitions.condition),
        allocation.results,
        salt_buckets,
        last_id,
        run,
    )
    return StagedAllocation(
        write_lines(
            store, ReplacePartitions(LINES.name, lines_df, affected_partitions), last_id
        ),
        warnings,
    )


def _plan_stripes(ledger: Ledger, allocation: Allocation) -> SaltBuckets:
    """Size salt buckets for partitions that may get results: existing lines plus one per source line and target."""
    expected_df = amounts.with_targets(
        allocation.queue, allocation.active_targets, allocation.exclusions
    )
    existing_df = ledger.lines.selectExpr(*LINE_PARTITION_COLUMNS, "false AS is_new")
    combined_df = existing_df.union(
        expected_df.selectExpr(*LINE_PARTITION_COLUMNS, "true")
    )
    partition_sizes_df = combined_df.groupBy(*LINE_PARTITION_COLUMNS).agg(
        expr("count(*) AS count"), expr("bool_or(is_new) AS is_touched")
    )
    return SaltBuckets.of(partition_sizes_df.filter("is_touched").drop("is_touched"))


def _filter_ledger(
    ledger: Ledger, budget_ids: Collection[int] | None, period_id: int | None
) -> Ledger:
    ledger = ledger.for_budgets(budget_ids)
    return (
        ledger
        if period_id is None
        else ledger.with_lines(ledger.lines.filter(col(PERIOD_ID) == period_id))
    )


def _allocate(ledger: Ledger, rule_ids: Collection[int] | None, run: Run) -> Allocation:
    active_rules_df = rules.get_active_rules(ledger.rules, run.day, rule_ids)
    if rule_ids is not None and active_rules_df.isEmpty():
        raise Refused(f"None of the rules {sorted(rule_ids)} is live on {run.day}")
    return amounts.allocate(ledger, active_rules_df)
