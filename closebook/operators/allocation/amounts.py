"""Compute allocated amounts and the reports used to reconcile them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from closebook.functions.money import zero_if_null, round_by_method, total
from closebook.ledger import Ledger
from closebook.operators.allocation import factors, rules, targets
from closebook.operators.allocation.factors import BASIS, SOURCE, TARGET
from closebook.operators.allocation.rules import RuleSelection
from closebook.operators.allocation.targets import RULE
from closebook.plans.chains import find_chain_ends
from closebook.plans.joins import skew_join, match_patterns
from closebook.plans.staging import run_concurrently, stage
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, CENTER_ID, PERIOD_ID, RULES

RESULT_COLUMNS = [
    RULE,
    "source_line_id",
    "target_position",
    TARGET,
    "share",
    "allocated_amount",
]

_WARNING_TEXT = f"concat('Rule ', {RULE}, ': No allocation targets resolved for rule')"


@dataclass(frozen=True)
class Allocation:
    """The inputs and results of a single allocation pass. Results are not posted to the ledger."""

    rules: DataFrame
    selection: RuleSelection
    active_targets: DataFrame
    exclusions: DataFrame
    queue: DataFrame
    results: DataFrame


def allocate(ledger: Ledger, rules_to_run: DataFrame) -> Allocation:
    """Compute one allocation result per rule, selected line and active target.

    The share is the target's explicit share, falling back to the factor for the rule's basis. Amounts
    use the rule's rounding settings, and remainders are not redistributed. A result is dropped if the
    target excludes the account or the absolute amount is below the rule's minimum.
    """

    def select_lines() -> tuple[RuleSelection, DataFrame]:
        selection = RuleSelection.of(ledger, rules_to_run)
        return selection, stage(selection.apply(rules.get_unallocated_lines(ledger)))

    (selection, queue), (active_targets, exclusions) = run_concurrently(
        rules_to_run.sparkSession,
        select_lines,
        lambda: resolve_targets_and_exclusions(ledger, rules_to_run),
    )
    pairs = with_targets(queue, active_targets, exclusions)
    # The explode blocks predicate pushdown. Without it, Spark inlines the whole computation into the
    # minimum-amount filter, and the generated method grows too large for the JVM to compile.
    amount = explode(
        array(round_by_method("source_amount * share", "rounding_method", "decimals"))
    )
    results = (
        factors.with_factors(
            pairs, ledger.centers, factors.compute_financial_totals(ledger, pairs=pairs)
        )
        .selectExpr(
            "*", "CAST(ifnull(target_share, factor) AS DECIMAL(18, 10)) AS share"
        )
        .withColumn("allocated_amount", amount)
        .filter("minimum_amount IS NULL OR abs(allocated_amount) >= minimum_amount")
        .select(*RESULT_COLUMNS, BUDGET_ID, ACCOUNT_ID, SOURCE, PERIOD_ID)
    )
    return Allocation(
        rules_to_run, selection, active_targets, exclusions, queue, results
    )


def with_targets(
    selected_rows: DataFrame, active_targets: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Join selected rows to their rule's active targets, dropping targets that exclude the row's account."""
    pairs = skew_join(
        selected_rows.withColumnRenamed(CENTER_ID, SOURCE), active_targets, [RULE]
    )
    return skew_join(pairs, exclusions, ["exclude_pattern", ACCOUNT_ID], "left_anti")


def compute_rule_totals(results: DataFrame) -> DataFrame:
    """Return the result count and total allocated amount for each rule that has results."""
    return results.groupBy(RULE).agg(
        expr("count(*) AS result_count"),
        total("allocated_amount").alias("allocated_amount"),
    )


def warnings(allocation: Allocation) -> DataFrame:
    """Return the rules that select lines but have no active target, with the number of lines affected."""
    return (
        allocation.queue.groupBy(RULE)
        .agg(expr("count(*) AS warning_count"))
        .join(_find_rules_without_target(allocation), RULE)
        .selectExpr("*", f"{_WARNING_TEXT} AS warning_text")
    )


def build_rule_report(allocation: Allocation) -> DataFrame:
    """Summarize selected and allocated amounts per rule, with a warning if it has lines but no active target."""
    queued_totals = allocation.queue.groupBy(RULE).agg(
        expr("count(*) AS queued_lines"), total("source_amount").alias("queued_amount")
    )
    metric_columns = [
        "queued_lines",
        "queued_amount",
        "result_count",
        "allocated_amount",
    ]
    return (
        allocation.rules.select(RULE)
        .join(queued_totals, RULE, "left")
        .join(compute_rule_totals(allocation.results), RULE, "left")
        .join(
            _find_rules_without_target(allocation).selectExpr(
                RULE, "true AS lacks_target"
            ),
            RULE,
            "left",
        )
        .fillna(0, metric_columns)
        .selectExpr(
            RULE,
            *metric_columns,
            "IF(lacks_target, queued_lines, 0) AS warning_count",
            f"IF(lacks_target AND queued_lines > 0, {_WARNING_TEXT}, NULL) AS warning_text",
        )
    )


def find_remainders(allocation: Allocation) -> DataFrame:
    """Return the source lines that a rule over- or under-allocates."""
    selected = allocation.queue.select(RULE, "source_line_id", "source_amount")
    allocated = allocation.results.select(RULE, "source_line_id", "allocated_amount")
    return (
        selected.unionByName(allocated, allowMissingColumns=True)
        .groupBy(RULE, "source_line_id")
        .agg(
            expr("max(source_amount) AS source_amount"),
            total("allocated_amount").alias("allocated_amount"),
            zero_if_null("max(source_amount) - ifnull(sum(allocated_amount), 0)").alias(
                "remainder_amount"
            ),
            expr("count(allocated_amount) AS target_count"),
        )
        .filter("remainder_amount != 0")
    )


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Return total amounts and line counts per budget, split by the ``is_allocated`` flag."""
    return lines.groupBy(BUDGET_ID).agg(
        total("IF(is_allocated, NULL, final_amount)").alias("unflagged_amount"),
        total("IF(is_allocated, final_amount, NULL)").alias("flagged_amount"),
        expr("count_if(NOT is_allocated) AS unflagged_lines"),
        expr("count_if(is_allocated) AS flagged_lines"),
    )


def trace_lineage(lines: DataFrame) -> DataFrame:
    """Trace each allocation line to its original source line, with a status of TRACED, BROKEN or LOOP."""
    edges = lines.selectExpr(
        "budget_line_item_id AS id", "allocation_source_line_id AS link"
    ).filter("link IS NOT NULL")
    origins = lines.selectExpr(
        "budget_line_item_id AS end_id",
        "budget_line_item_id AS origin_line_id",
        f"{CENTER_ID} AS origin_cost_center_id",
    )
    return skew_join(
        find_chain_ends(stage(edges)), origins, ["end_id"], "left"
    ).selectExpr(
        "id AS budget_line_item_id",
        "CASE WHEN end_id IS NULL THEN 'LOOP' WHEN origin_line_id IS NULL THEN 'BROKEN' ELSE 'TRACED' END"
        " AS trace_status",
        "origin_line_id",
        "origin_cost_center_id",
        "IF(origin_line_id IS NULL, NULL, hop_count) AS hop_count",
    )


def resolve_targets_and_exclusions(
    ledger: Ledger, rules_to_run: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the active targets with their rule settings, and the accounts matching each exclude pattern."""
    resolved_targets = targets.resolve_targets(rules_to_run, ledger.centers).filter(
        "target_is_active"
    )
    active_targets = stage(
        skew_join(resolved_targets, rules_to_run, [RULE]).selectExpr(
            RULE,
            "target_position",
            TARGET,
            "target_share",
            f"IF(target_share IS NULL, {BASIS}, NULL) AS {BASIS}",
            "exclude_pattern",
            "rounding_method",
            f"ifnull(rounding_precision, {RULES.defaults['rounding_precision']}) AS decimals",
            "minimum_amount",
        )
    )
    account_numbers = ledger.accounts.select(ACCOUNT_ID, "account_number")
    return active_targets, stage(
        match_patterns(
            active_targets, "exclude_pattern", account_numbers, "account_number"
        )
    )


def _find_rules_without_target(allocation: Allocation) -> DataFrame:
    return allocation.rules.select(RULE).join(
        allocation.active_targets.select(RULE).distinct(), RULE, "left_anti"
    )
