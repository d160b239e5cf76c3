"""Reciprocal cost allocation for service centers that charge each other.

A center charges each target a share of its gross amount on an account: its direct lines plus the charges it receives.
For each budget, period and account, the gross amounts H therefore satisfy the linear system

    H[i] = direct[i] + sum over j of share[j -> i] * H[j].

These systems are partitioned into salt buckets (stripes). Rules are resolved once into routes between centers,
regardless of the number of cells, and each stripe is joined to its reachable routes. All stripes are then settled with
a single shuffle.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from closebook.functions.money import zero_if_null, total
from closebook.ledger import Ledger
from closebook.operators.allocation import amounts, factors
from closebook.operators.allocation.circulation import (
    RECEIVER_KEY,
    SCOPE_KEY,
    SENDER_KEY,
    propagate_charges,
)
from closebook.operators.allocation.factors import BASIS, SOURCE, TARGET
from closebook.operators.allocation.rules import RuleSelection, get_unallocated_lines
from closebook.operators.allocation.settlement import SHARE_SCALE, settle_stripes
from closebook.operators.allocation.targets import RULE
from closebook.plans.joins import skew_join, build_report_grid
from closebook.plans.ordering import number_rows
from closebook.plans.staging import run_concurrently, stage
from closebook.plans.stripes import SaltBuckets
from closebook.schemas import (
    ACCOUNT_ID,
    BUDGET_ID,
    CELL_KEY,
    CENTER_ID,
    LINE_PARTITION_COLUMNS,
)

MAX_ROUTES_PER_STRIPE = 1 << 22

_ACCOUNT_PATTERN = "source_account_pattern"
_ACCOUNT_FILTER_KEY = [_ACCOUNT_PATTERN, "exclude_pattern"]


def allocate_reciprocally(
    ledger: Ledger, rules: DataFrame, stripe_routes: int = MAX_ROUTES_PER_STRIPE
) -> DataFrame:
    """Compute the settled balance of every cell that has lines to allocate or receives charges from such a cell.

    Rules select cells, targets and shares as in a standard allocation, but rounding and minimum amounts do not apply.
    Only positive shares are used, and a cell's shares are normalized if they sum to more than 1. ``settled_amount`` is
    direct plus received minus charged. ``settlement_status`` is CLOSED_CIRCLE for centers that allocate everything
    exclusively to each other, which therefore retain their balances, and SETTLED otherwise.

    Stripes with more than ``stripe_routes`` reachable routes are settled iteratively rather than in a single task.
    """
    selection, targets_and_exclusions, (salt_buckets, lines, systems) = (
        run_concurrently(
            rules.sparkSession,
            lambda: RuleSelection.of(ledger, rules),
            lambda: amounts.resolve_targets_and_exclusions(ledger, rules),
            lambda: _prepare_lines_and_systems(ledger),
        )
    )
    routes, account_filters = _build_routes_and_account_filters(
        ledger, selection, *targets_and_exclusions
    )
    reachable_routes, route_counts = _assign_routes_to_stripes(lines, systems, routes)
    # Safe to collect: there is at most one row per stripe.
    fits_in_task = ~col("stripe").isin(
        [
            row.stripe
            for row in route_counts.filter(col("routes") > stripe_routes).collect()
        ]
    )
    stripe_filters = skew_join(
        systems.select("stripe", ACCOUNT_ID).distinct(), account_filters, [ACCOUNT_ID]
    )
    valid_lines = skew_join(
        lines, ledger.accounts.select(ACCOUNT_ID), [ACCOUNT_ID], "left_semi"
    )
    valid_lines = skew_join(
        valid_lines,
        ledger.centers.selectExpr(f"{CENTER_ID} AS {SOURCE}"),
        [SOURCE],
        "left_semi",
    )
    settled = settle_stripes(
        valid_lines.filter(fits_in_task),
        reachable_routes.filter(fits_in_task),
        stripe_filters.filter(fits_in_task),
        salt_buckets.count,
    )
    if not (oversized_stripe_lines := valid_lines.filter(~fits_in_task)).isEmpty():
        direct_amounts = stage(
            oversized_stripe_lines.groupBy(*SENDER_KEY).agg(
                total("direct_amount").alias("direct_amount")
            )
        )
        settled = settled.unionByName(
            _settle_iteratively(
                direct_amounts,
                _make_share_resolver(ledger, selection, targets_and_exclusions),
            )
        )
    gross_amount_expr = "(double(direct_amount) + received_amount)"
    return settled.withColumns(
        {CENTER_ID: col(SOURCE), "direct_amount": zero_if_null("direct_amount")}
    ).selectExpr(
        *CELL_KEY,
        "direct_amount",
        "received_amount",
        f"passed_on * {gross_amount_expr} + 0D AS charged_amount",
        f"kept * {gross_amount_expr} + 0D AS settled_amount",
        "IF(is_closed, 'CLOSED_CIRCLE', 'SETTLED') AS settlement_status",
    )


def _prepare_lines_and_systems(
    ledger: Ledger,
) -> tuple[SaltBuckets, DataFrame, DataFrame]:
    """Return the salt buckets, along with the unallocated lines and their systems tagged by stripe.

    All lines of a system share a stripe. The lines are not shuffled yet.
    """
    lines = get_unallocated_lines(ledger).withColumnRenamed(CENTER_ID, SOURCE)
    systems = stage(lines.groupBy(*SCOPE_KEY).count())
    salt_buckets = SaltBuckets.of(
        systems.groupBy(*LINE_PARTITION_COLUMNS).agg(F.sum("count").alias("count"))
    )
    lines = lines.select(
        *SENDER_KEY, zero_if_null("source_amount").alias("direct_amount")
    )
    return (
        salt_buckets,
        salt_buckets.place(lines, ACCOUNT_ID),
        salt_buckets.place(systems, ACCOUNT_ID),
    )


def _build_routes_and_account_filters(
    ledger: Ledger,
    selection: RuleSelection,
    active_targets: DataFrame,
    exclusions: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the routes with a positive share, and the accounts allowed by each account filter.

    An account filter, identified by the ``gate`` column, combines a rule's account pattern with a target's exclude
    pattern. A route with a null source applies to every center.
    """
    group_wide_rules = selection.group_wide_accounts.select(
        RULE, _ACCOUNT_PATTERN
    ).distinct()
    group_wide_rules = skew_join(active_targets, group_wide_rules, [RULE])
    factor_based_pairs = build_report_grid(
        selection.all_centers,
        CENTER_ID,
        group_wide_rules.filter("target_share IS NULL"),
    )
    pairs = stage(
        skew_join(selection.rule_centers, active_targets, [RULE])
        .unionByName(factor_based_pairs)
        .unionByName(
            group_wide_rules.filter("target_share IS NOT NULL"),
            allowMissingColumns=True,
        )
        .selectExpr(
            f"{CENTER_ID} AS {SOURCE}",
            TARGET,
            "target_share",
            BASIS,
            *_ACCOUNT_FILTER_KEY,
        )
    )
    totals, filter_ids = run_concurrently(
        pairs.sparkSession,
        lambda: factors.compute_financial_totals(ledger, pairs=pairs),
        lambda: number_rows(pairs.select(*_ACCOUNT_FILTER_KEY).distinct(), "gate"),
    )
    period_pairs = stage(
        factors.expand_to_measured_periods(
            skew_join(pairs, filter_ids, _ACCOUNT_FILTER_KEY).drop(
                *_ACCOUNT_FILTER_KEY
            ),
            totals,
        )
    )
    scaled_share_expr = (
        f"rint(double(ifnull(target_share, factor)) * {SHARE_SCALE}) AS part"
    )
    routes = factors.with_factors(period_pairs, ledger.centers, totals)
    routes = stage(
        routes.selectExpr(
            *LINE_PARTITION_COLUMNS,
            f"{SOURCE} AS sender",
            TARGET,
            "gate",
            scaled_share_expr,
        )
    )
    matched_accounts = skew_join(
        filter_ids, selection.pattern_accounts, [_ACCOUNT_PATTERN]
    )
    allowed_accounts = skew_join(
        matched_accounts, exclusions, ["exclude_pattern", ACCOUNT_ID], "left_anti"
    )
    return routes.filter("part > 0"), allowed_accounts.select("gate", ACCOUNT_ID)


def _assign_routes_to_stripes(
    lines: DataFrame, systems: DataFrame, routes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the routes that each stripe's cells may reach, and the route count per stripe."""
    join_keys = ["stripe", "sender"]
    senders = stage(
        routes.groupBy("sender").agg(expr(f"count_if({BUDGET_ID} IS NULL) AS routes"))
    )
    sender_edges = skew_join(
        routes.select("sender", TARGET),
        senders.selectExpr(f"sender AS {TARGET}"),
        [TARGET],
        "left_semi",
    )
    initial_senders = skew_join(
        lines.select("stripe", SOURCE),
        senders.selectExpr(f"sender AS {SOURCE}"),
        [SOURCE],
        "left_semi",
    )
    start_nodes = initial_senders.toDF(*join_keys).union(
        systems.selectExpr("stripe", "NULL")
    )
    sender_edges, periods, *visited = run_concurrently(
        lines.sparkSession,
        lambda: stage(sender_edges.distinct()),
        lambda: stage(systems.select("stripe", *LINE_PARTITION_COLUMNS).distinct()),
        lambda: stage(start_nodes.distinct()),
    )
    while not visited[-1].isEmpty():
        successors = (
            skew_join(visited[-1], sender_edges, ["sender"])
            .select("stripe", TARGET)
            .toDF(*join_keys)
            .distinct()
        )
        visited.append(
            stage(
                successors.join(
                    reduce(DataFrame.union, visited).hint("merge"),
                    join_keys,
                    "left_anti",
                )
            )
        )

    # Use a sort-merge join: these low-cardinality tables are far smaller on disk than they would be when broadcast.
    reachable_senders = reduce(DataFrame.union, visited).hint("merge")
    static_routes = skew_join(
        routes.filter(f"{BUDGET_ID} IS NULL"), reachable_senders, ["sender"]
    )
    period_routes = stage(
        skew_join(
            skew_join(
                routes.dropna(subset=BUDGET_ID), periods, [*LINE_PARTITION_COLUMNS]
            ),
            reachable_senders,
            join_keys,
            "left_semi",
        )
    )
    partial_counts = (
        skew_join(senders, reachable_senders, ["sender"])
        .select("stripe", "routes")
        .union(period_routes.selectExpr("stripe", "1L"))
    )
    route_counts = partial_counts.groupBy("stripe").agg(F.sum("routes").alias("routes"))
    return (
        static_routes.unionByName(period_routes).withColumnRenamed("sender", SOURCE),
        route_counts,
    )


def _settle_iteratively(
    direct_amounts: DataFrame, resolve_shares: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the same result as ``settle_stripes`` for systems of any size, using a few shuffles per hop."""
    cells, shares = _find_reachable_subgraph(direct_amounts, resolve_shares)
    closed_cells = stage(_find_closed_components(shares))
    open_shares = stage(skew_join(shares, closed_cells, SENDER_KEY, "left_anti"))
    initial_charges = direct_amounts.selectExpr(
        *SCOPE_KEY, f"{SOURCE} AS {TARGET}", "direct_amount AS charge"
    )
    charges = propagate_charges(
        initial_charges, open_shares.select(*SENDER_KEY, TARGET, "share")
    )
    fractions = open_shares.selectExpr(
        *SENDER_KEY, "double(passed_on) AS passed_on", "double(1 - passed_on) AS kept"
    )
    return (
        cells.join(direct_amounts, SENDER_KEY, "left")
        .join(
            charges.groupBy(*RECEIVER_KEY)
            .agg(F.sum("charge"))
            .toDF(*SENDER_KEY, "received_amount"),
            SENDER_KEY,
            "left",
        )
        .join(fractions.distinct(), SENDER_KEY, "left")
        .join(closed_cells.selectExpr("*", "true AS is_closed"), SENDER_KEY, "left")
        .fillna({"received_amount": 0, "passed_on": 0, "kept": 1, "is_closed": False})
    )


def _make_share_resolver(
    ledger: Ledger,
    selection: RuleSelection,
    targets_and_exclusions: tuple[DataFrame, DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes each cell's ``share`` per target and its total outgoing share, ``passed_on``."""
    totals = factors.compute_financial_totals(ledger)

    def resolve_shares(cells: DataFrame) -> DataFrame:
        selected_cells = selection.apply(cells.withColumnRenamed(SOURCE, CENTER_ID))
        routes = stage(
            amounts.with_targets(selected_cells, *targets_and_exclusions).select(
                *SENDER_KEY, TARGET, "target_share", BASIS
            )
        )
        raw_shares = (
            factors.with_factors(routes, ledger.centers, totals)
            .groupBy(*SENDER_KEY, TARGET)
            .agg(expr("sum(greatest(ifnull(target_share, factor), 0)) AS part"))
            .filter("part > 0")
        )
        share_totals = raw_shares.groupBy(*SENDER_KEY).agg(F.sum("part").alias("whole"))
        return skew_join(raw_shares, share_totals, SENDER_KEY).selectExpr(
            *SENDER_KEY,
            TARGET,
            "double(part) / greatest(double(whole), 1) AS share",
            "CAST(least(whole, 1BD) AS DECIMAL(11, 10)) AS passed_on",
        )

    return resolve_shares


def _find_reachable_subgraph(
    start_cells: DataFrame, get_edges: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Find the reachable cells and their outgoing edges by breadth-first search. ``start_cells`` must be distinct."""
    visited = [start_cells.select(*SENDER_KEY)]
    edges = []
    while True:
        edges.append(stage(get_edges(visited[-1])))
        receivers = edges[-1].select(*RECEIVER_KEY).distinct().toDF(*SENDER_KEY)
        visited.append(
            stage(
                receivers.join(
                    reduce(DataFrame.union, visited), SENDER_KEY, "left_anti"
                )
            )
        )
        if visited[-1].isEmpty():
            return reduce(DataFrame.union, visited), reduce(DataFrame.union, edges)


def _find_closed_components(shares: DataFrame) -> DataFrame:
    """Return the cells in strongly connected components that retain nothing and have no outgoing edges.

    Each cell is labeled with its minimum reachable center, so all members of a closed component share the label of its
    lowest center. A cell labeled with itself is therefore the root of a closed component, unless it reaches a cell with
    a different label.
    """
    edges = stage(shares.filter("passed_on = 1").select(*SENDER_KEY, TARGET))
    labels = _find_min_reachable(edges)
    candidate_edges = stage(
        skew_join(
            _with_target_min_reachable(edges, labels),
            labels.filter("least.is_full"),
            SENDER_KEY,
        )
    )
    same_label_edges = candidate_edges.filter("beyond = least")
    roots = labels.filter(f"least.is_full AND least.id = {SOURCE}")
    members, _ = _find_reachable_subgraph(
        roots, lambda cells: skew_join(same_label_edges, cells, SENDER_KEY, "left_semi")
    )
    open_components = (
        skew_join(
            candidate_edges.filter("beyond != least"), members, SENDER_KEY, "left_semi"
        )
        .select(*SCOPE_KEY, "least")
        .distinct()
    )
    return skew_join(
        members.join(labels, SENDER_KEY),
        open_components,
        [*SCOPE_KEY, "least"],
        "left_anti",
    ).select(*SENDER_KEY)


def _find_min_reachable(edges: DataFrame) -> DataFrame:
    """Label each sender with its minimum reachable center, as ``least``. Centers that retain a share sort first."""
    labels = stage(
        edges.selectExpr(
            *SENDER_KEY, f"struct(true AS is_full, {SOURCE} AS id) AS least"
        ).distinct()
    )
    while True:
        min_successor_labels = (
            _with_target_min_reachable(edges, labels)
            .groupBy(*SENDER_KEY)
            .agg(F.min("beyond").alias("beyond"))
        )
        candidate_labels = stage(labels.join(min_successor_labels, SENDER_KEY))
        labels = candidate_labels.selectExpr(
            *SENDER_KEY, "least(least, beyond) AS least"
        )
        if candidate_labels.filter("least.is_full AND beyond < least").isEmpty():
            return labels


def _with_target_min_reachable(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labeled_edges = skew_join(
        edges, labels.withColumnRenamed(SOURCE, TARGET), RECEIVER_KEY, "left"
    )
    return labeled_edges.selectExpr(
        *edges.columns,
        f"ifnull(least, struct(false AS is_full, {TARGET} AS id)) AS beyond",
    )
