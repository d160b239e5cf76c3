"""Select active allocation rules, resolve their execution order and match them to source lines."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebook.functions.times import is_effective_on
from closebook.ledger import Ledger
from closebook.operators.allocation.targets import RULE
from closebook.plans.chains import find_chain_ends, compute_chain_paths
from closebook.plans.joins import skew_join, match_patterns
from closebook.plans.staging import run_concurrently, stage
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, CELL_KEY, CENTER_ID

MAX_DEPENDENCY_LEVEL = 10
DEFAULT_MAX_WAVES = 100

_CENTER_PATTERN = "source_cost_center_pattern"
_ACCOUNT_PATTERN = "source_account_pattern"


def get_active_rules(
    rules: DataFrame, as_of: date, rule_ids: Collection[int] | None = None
) -> DataFrame:
    """Return the active rules effective on ``as_of``, optionally filtered to ``rule_ids``."""
    active_rules = rules.filter("is_active").filter(is_effective_on(as_of))
    return (
        active_rules
        if rule_ids is None
        else active_rules.filter(col(RULE).isin(list(rule_ids)))
    )


def resolve_prerequisites(
    rules: DataFrame, max_level: int = MAX_DEPENDENCY_LEVEL
) -> DataFrame:
    """Return each rule's direct and transitive prerequisites. Traversal stops at one missing from ``rules``."""
    nodes = rules.selectExpr(
        f"{RULE} AS id", "depends_on_rule_id AS link", "depends_on_rule_id AS needed"
    )
    prerequisites_expr = (
        f"array_distinct(array_compact(slice(needed, 1, {max_level:d})))"
    )
    return (
        compute_chain_paths(nodes.filter("link IS NOT NULL"), max_level)
        .selectExpr(
            f"id AS {RULE}",
            f"posexplode({prerequisites_expr}) AS (index, prerequisite_rule_id)",
        )
        .selectExpr(RULE, "prerequisite_rule_id", "index + 1 AS dependency_level")
    )


def assign_waves(rules: DataFrame, rules_with_results: DataFrame) -> DataFrame:
    """Assign each runnable rule a ``wave``: 1 if it has no prerequisite, otherwise its prerequisite's wave plus 1.

    A prerequisite is satisfied only if it runs and is in ``rules_with_results``, the distinct rules that produce
    a result. Rules that depend on an unsatisfied prerequisite or on a cycle are excluded.
    """
    root_rules = rules.filter("depends_on_rule_id IS NULL").select(RULE)
    dependencies = rules.selectExpr(f"{RULE} AS id", "depends_on_rule_id AS link")
    unblocked = skew_join(
        dependencies,
        rules_with_results.selectExpr(f"{RULE} AS link"),
        ["link"],
        "left_semi",
    )
    dependents = skew_join(
        find_chain_ends(stage(unblocked)),
        root_rules.selectExpr(f"{RULE} AS end_id"),
        ["end_id"],
        "left_semi",
    )
    return root_rules.selectExpr(RULE, "1 AS wave").union(
        dependents.selectExpr("id", "hop_count + 1")
    )


def queue(ledger: Ledger, rules: DataFrame) -> DataFrame:
    """Pair each rule with the unallocated, non-zero lines it selects, at each line's full amount."""
    return RuleSelection.of(ledger, rules).apply(get_unallocated_lines(ledger))


def get_unallocated_lines(ledger: Ledger) -> DataFrame:
    """Return the unallocated, non-zero lines that belong to an existing budget."""
    lines = ledger.lines.filter("final_amount != 0 AND NOT is_allocated").selectExpr(
        "budget_line_item_id AS source_line_id",
        "final_amount AS source_amount",
        *CELL_KEY,
    )
    return skew_join(lines, ledger.budgets.select(BUDGET_ID), [BUDGET_ID], "left_semi")


@dataclass(frozen=True)
class RuleSelection:
    """The cost centers and accounts selected by a set of rules.

    Patterns are matched against the master tables only. Rows are then equi-joined to the rules:
    on cost center if the rule restricts it, and on account otherwise.
    """

    all_centers: DataFrame
    rule_centers: DataFrame
    pattern_accounts: DataFrame
    group_wide_accounts: DataFrame

    @classmethod
    def of(cls, ledger: Ledger, rules: DataFrame) -> RuleSelection:
        """Match the rules' ids and patterns against a ledger's master tables."""
        selectors = rules.selectExpr(
            RULE,
            f"source_cost_center_id AS {CENTER_ID}",
            _CENTER_PATTERN,
            f"ifnull({_ACCOUNT_PATTERN}, '%') AS {_ACCOUNT_PATTERN}",
        )
        rule_centers, account_matches = run_concurrently(
            rules.sparkSession,
            lambda: stage(_match_centers(selectors, ledger.centers)),
            lambda: _match_accounts(selectors, ledger.accounts),
        )
        return cls(ledger.centers.select(CENTER_ID), rule_centers, *account_matches)

    def apply(self, df: DataFrame) -> DataFrame:
        """Pair each rule with the rows of ``df`` whose cost center and account it selects."""
        by_center = skew_join(df, self.rule_centers, [CENTER_ID])
        by_center = skew_join(
            by_center,
            self.pattern_accounts,
            [_ACCOUNT_PATTERN, ACCOUNT_ID],
            "left_semi",
        )
        by_account = skew_join(df, self.group_wide_accounts, [ACCOUNT_ID])
        by_account = skew_join(by_account, self.all_centers, [CENTER_ID], "left_semi")
        return by_center.unionByName(by_account).select(RULE, *df.columns)


def _match_accounts(
    selectors: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the matching accounts per account pattern, and per rule that applies to all cost centers."""
    matches = match_patterns(
        selectors,
        _ACCOUNT_PATTERN,
        accounts.select(ACCOUNT_ID, "account_number"),
        "account_number",
    )
    by_pattern = stage(matches.drop("account_number"))
    group_wide = selectors.filter(
        f"{CENTER_ID} IS NULL AND {_CENTER_PATTERN} IS NULL"
    ).select(RULE, _ACCOUNT_PATTERN)
    return by_pattern, stage(skew_join(group_wide, by_pattern, [_ACCOUNT_PATTERN]))


def _match_centers(selectors: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the existing cost centers that each rule selects by id, by pattern or by both."""
    matches = match_patterns(
        selectors,
        _CENTER_PATTERN,
        centers.select(CENTER_ID, "cost_center_code"),
        "cost_center_code",
    )
    valid_pairs = matches.unionByName(
        centers.select(CENTER_ID), allowMissingColumns=True
    )
    by_id = skew_join(selectors, valid_pairs, [CENTER_ID, _CENTER_PATTERN], "left_semi")
    by_pattern = skew_join(
        selectors.filter(f"{CENTER_ID} IS NULL").drop(CENTER_ID),
        matches,
        [_CENTER_PATTERN],
    )
    columns = [RULE, CENTER_ID, _ACCOUNT_PATTERN]
    return by_id.select(*columns).union(by_pattern.select(*columns))
