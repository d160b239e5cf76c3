"""Line-level matching for intercompany pairs.

A line's candidates are the other entity's lines on the partner account in the same period. Either
side can be huge, so no operator here builds the Cartesian product of lines. Instead, each entity's amounts
define intervals within which the result is constant, and lines are range-joined to those intervals by rank.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    lit,
)

from closebook.functions.money import (
    SMALLEST_AMOUNT,
    format_amount,
    zero_if_null,
    safe_divide,
)
from closebook.operators.intercompany.balances import (
    BALANCE_KEY,
    ENTITY,
    PAIR_KEY,
    PARTNER,
    Tolerance,
)
from closebook.plans.joins import skew_join, salted_join
from closebook.plans.ordering import (
    stage_sorted_slices,
    top_n_per_group,
    number_rows_within_group,
    with_preceding_sums,
    with_nearest_non_null,
)
from closebook.plans.ranks import join_rank_ranges, rank_points_and_boundaries
from closebook.schemas import ACCOUNT_ID, BUDGET_ID, PERIOD_ID

MATCHES_PER_DOCUMENT = 1000

_SOURCE_KEY = [BUDGET_ID, "entity1_code", ACCOUNT_ID]
# The join key between a line and its candidates, and the same key scoped to one counterpart entity.
_MATCH_KEY = [BUDGET_ID, PARTNER, PERIOD_ID]
_CANDIDATE_KEY = [*_MATCH_KEY, "entity2_code"]
_AS_SOURCE = [*_MATCH_KEY, f"{ENTITY} AS entity1_code", ACCOUNT_ID]
_AS_COUNTERPART = [
    BUDGET_ID,
    f"{ACCOUNT_ID} AS {PARTNER}",
    PERIOD_ID,
    f"{ENTITY} AS entity2_code",
]
_AMOUNT_UPPER_BOUND = f"{10**20}BD"
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def find_closest_matches(
    lines: DataFrame, pairs: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return the closest offsetting candidate for each line of each pair's first entity.

    A line whose negated amount falls between two adjacent candidates of an entity matches the nearer one, with ties
    broken by lowest id. Only the lines are sorted. They fan out to the counterpart entities once, at the very end.
    """
    source_lines = lines.selectExpr(
        *_AS_SOURCE, "-amount AS amount", "line_id AS source_line_id"
    )
    candidates = (
        lines.selectExpr(*_AS_COUNTERPART, "amount", "line_id")
        .groupBy(*_CANDIDATE_KEY, "amount")
        .agg(expr("struct(amount, min(line_id) AS line_id) AS above"))
    )
    # Add a sentinel upper bound to every candidate group, including entities with no lines in the period.
    counterparts = pairs.select(BUDGET_ID, PARTNER, "entity2_code").distinct()
    sentinel_keys = skew_join(
        counterparts, source_lines.select(*_MATCH_KEY).distinct(), [BUDGET_ID, PARTNER]
    )
    boundaries = candidates.unionByName(
        sentinel_keys.withColumn("amount", expr(_AMOUNT_UPPER_BOUND)),
        allowMissingColumns=True,
    )

    ranked, boundaries = rank_points_and_boundaries(
        source_lines, boundaries, _MATCH_KEY, "amount"
    )
    ranges = with_nearest_non_null(
        boundaries, _CANDIDATE_KEY, "struct(rank, above)", before="previous"
    ).selectExpr(
        *_CANDIDATE_KEY,
        "ifnull(previous.rank, 0) AS start",
        "rank AS stop",
        "previous.above AS below",
        "above",
    )
    candidate_exprs = [
        f"IF({side} IS NULL, NULL, struct(abs({side}.amount - amount) AS gap, {side}.line_id, {side}.amount))"
        for side in ("below", "above")
    ]
    matched = skew_join(
        join_rank_ranges(ranked, ranges, _MATCH_KEY),
        pairs.select(*PAIR_KEY),
        PAIR_KEY,
        "left_semi",
    ).selectExpr(
        *PAIR_KEY,
        "source_line_id",
        "-amount AS own",
        f"least({', '.join(candidate_exprs)}) AS best",
    )
    return _describe_matches(matched, tolerance, *PAIR_KEY)


def find_closest_on_partner_account(
    lines: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return each line's closest offsetting line on its partner account, in any entity or period, excluding itself.

    The entity and period of both lines are included to help identify mispostings. Ties are broken by lowest id.
    """
    group_key = [BUDGET_ID, PARTNER]
    line_struct = f"struct(line_id, amount, {ENTITY}, {PERIOD_ID}) AS line"
    candidate_lines = lines.selectExpr(
        BUDGET_ID, f"{ACCOUNT_ID} AS {PARTNER}", "amount", line_struct
    )
    # Two lines per amount are enough, since at most one of them is the source line itself.
    candidates = (
        top_n_per_group(
            candidate_lines, "rank", [*group_key, "amount"], ["line.line_id"], 2
        )
        .groupBy(*group_key, "amount")
        .agg(collect_list("line").alias("offers"), lit(0).alias("side"))
    )
    # If an account is its own partner, a line may be its own nearest neighbour, so also probe both sides of its amount.
    probe_count = f"IF({ACCOUNT_ID} = {PARTNER}, 3, 1)"
    probe_expr = f"inline(slice(array((0 - amount, 1), (amount + 0, -1), (amount + 0, 1)), 1, {probe_count})) AS (amount, side)"
    probes = lines.selectExpr(*group_key, line_struct, probe_expr)
    sorted_rows = stage_sorted_slices(
        probes.unionByName(candidates, allowMissingColumns=True),
        [*group_key, "amount", "side", "line.line_id"],
    )
    best_match_expr = """array_min(transform(
        filter(flatten(array_compact(array(below, above))), offer -> offer.line_id != line.line_id),
        offer -> struct(abs(offer.amount + line.amount) AS gap, offer.line_id, offer.amount, offer AS offer)))"""
    matched = (
        with_nearest_non_null(
            sorted_rows, group_key, "offers", before="below", after="above"
        )
        .filter("line IS NOT NULL")
        .groupBy(BUDGET_ID, "line")
        .agg(expr(f"min({best_match_expr}) AS best"))
        .selectExpr("*", "line.line_id AS source_line_id", "line.amount AS own")
    )
    entity_period_columns = [
        expr(f"{line}.{column} AS {side}_{name}")
        for side, line in (("source", "line"), ("target", "best.offer"))
        for column, name in ((ENTITY, ENTITY), (PERIOD_ID, "period_id"))
    ]
    return _describe_matches(matched, tolerance, BUDGET_ID, *entity_period_columns)


def grade_pairs(
    lines: DataFrame, pairs: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Add match counts over all line-candidate combinations, a detailed status and a hash to each pair.

    The combinations are counted without being materialized. The total is a product of line counts per period, and
    matches within tolerance come from running counts over the sorted amounts, regardless of the tolerance's size.
    """
    amount_counts = lines.groupBy(*BALANCE_KEY, PARTNER, PERIOD_ID, "amount").agg(
        expr("count(*) AS lines")
    )
    period_counts = amount_counts.groupBy(*BALANCE_KEY, PARTNER, PERIOD_ID).agg(
        expr("sum(lines) AS lines")
    )
    source_counts = (
        period_counts.groupBy(*BALANCE_KEY)
        .agg(F.sum("lines"))
        .toDF(*_SOURCE_KEY, "source_lines")
    )
    pair_counts = skew_join(pairs, source_counts, _SOURCE_KEY)
    pair_counts = skew_join(
        pair_counts, _count_all_combinations(period_counts), PAIR_KEY, "left"
    )
    pair_counts = skew_join(
        pair_counts,
        _count_matching_combinations(amount_counts, tolerance.greatest_difference),
        PAIR_KEY,
        "left",
    )
    rounded_amount = "CAST(round(abs(entity1_amount), 0) AS DECIMAL(38, 4))"
    return pair_counts.fillna(
        0, ["combinations", "matched_lines", "exact_matches", "close_matches"]
    ).selectExpr(
        *pairs.columns,
        "source_lines",
        "exact_matches",
        "close_matches - exact_matches AS tolerance_matches",
        "combinations - close_matches AS partial_matches",
        "source_lines - matched_lines AS unmatched_lines",
        "CASE WHEN pair_status = 'RECONCILED' THEN 'RECONCILED' WHEN exact_matches > 0 THEN 'MATCHED'"
        " WHEN combinations > close_matches THEN 'PARTIAL_MATCH' ELSE 'UNRECONCILED' END AS detail_status",
        f"sha2(concat_ws('|', entity1_code, ifnull(entity2_code, ''), {ACCOUNT_ID}, {rounded_amount}), 256) AS pair_hash",
    )


def rank_by_severity(graded_pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account number and a ``report_rank`` per budget: worst status first, then largest variance."""
    sort_order = [
        expr(
            "CASE detail_status WHEN 'UNRECONCILED' THEN 1 WHEN 'PARTIAL_MATCH' THEN 2 ELSE 3 END"
        ),
        F.abs("variance_amount").desc(),
        "entity1_code",
        asc_nulls_last("entity2_code"),
        ACCOUNT_ID,
    ]
    with_account_number = skew_join(
        graded_pairs, accounts.select(ACCOUNT_ID, "account_number"), [ACCOUNT_ID]
    )
    return number_rows_within_group(
        with_account_number, "report_rank", [BUDGET_ID], sort_order
    )


def compute_report_statistics(budgets: DataFrame, graded_pairs: DataFrame) -> DataFrame:
    """Count the ``grade_pairs`` rows and sum their absolute variances per budget. A sum over no pairs is null."""
    count_conditions = {
        "total_pairs": "true",
        "reconciled_pairs": "detail_status = 'RECONCILED'",
        "unreconciled_pairs": "detail_status = 'UNRECONCILED'",
    }
    sum_conditions = {
        "total_variance": "true",
        "out_of_tolerance_variance": "detail_status != 'RECONCILED'",
        "unreconciled_variance": "detail_status = 'UNRECONCILED'",
    }
    statistics = graded_pairs.groupBy(BUDGET_ID).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
        *(
            expr(f"sum(abs(variance_amount)) FILTER (WHERE {condition}) AS {name}")
            for name, condition in sum_conditions.items()
        ),
    )
    return (
        budgets.select(BUDGET_ID)
        .join(statistics, BUDGET_ID, "left")
        .fillna(0, list(count_conditions))
    )


def build_report_documents(ranked_pairs: DataFrame, matches: DataFrame) -> DataFrame:
    """Nest matches under their pairs for Spark's XML writer, where a ``_`` prefix marks an attribute.

    A pair with many lines is split by hash into several documents of about ``MATCHES_PER_DOCUMENT`` matches each.
    """
    part_count = f"ceil(source_lines / {MATCHES_PER_DOCUMENT})"
    text_attributes = {
        "Entity1": "entity1_code",
        "Entity2": "entity2_code",
        "Account": "account_number",
    }
    header_exprs = [
        f"{BUDGET_ID} AS _BudgetID",
        "report_rank AS _Rank",
        f"pmod(xxhash64(source_line_id), {part_count}) + 1 AS _Part",
        f"{part_count} AS _Parts",
        *(
            f"regexp_replace({column}, r'{_INVALID_XML_CHARS}', '?') AS _{name}"
            for name, column in text_attributes.items()
        ),
        "detail_status AS _Status",
        "entity1_amount AS Amount1",
        "entity2_amount AS Amount2",
        "variance_amount AS Variance",
    ]
    match_struct = (
        "struct(source_line_id AS _SourceLineID, target_line_id AS _TargetLineID, match_type AS _Type,"
        " match_score AS _Score, match_details AS _VALUE)"
    )
    return (
        skew_join(matches, ranked_pairs, PAIR_KEY)
        .groupBy(*map(expr, header_exprs))
        .agg(expr(f"sort_array(collect_list({match_struct})) AS Match"))
        .withColumn(BUDGET_ID, col("_BudgetID"))
        .orderBy(BUDGET_ID, "_Rank", "_Part")
    )


def _describe_matches(
    matched: DataFrame, tolerance: Tolerance, *leading_columns: str | Column
) -> DataFrame:
    """Classify, score and describe the match between each ``own`` amount and its ``best`` candidate."""
    match_type = (
        "CASE WHEN best IS NULL THEN 'UNMATCHED_SOURCE' WHEN best.gap = 0 THEN 'EXACT'"
        f" WHEN best.gap <= {tolerance.greatest_difference:f}BD THEN 'TOLERANCE' ELSE 'PARTIAL' END"
    )
    score = coalesce(
        safe_divide("abs(own) - abs(difference_amount)", "abs(own)"),
        expr("IF(best.gap = 0, 1D, 0D)"),
    )
    formatted_amounts = map(
        format_amount, ("own", "ifnull(best.amount, 0)", "difference_amount")
    )
    return matched.withColumn(
        "difference_amount", zero_if_null("own + ifnull(best.amount, 0)")
    ).select(
        *leading_columns,
        "source_line_id",
        expr("best.line_id AS target_line_id"),
        expr(f"{match_type} AS match_type"),
        "difference_amount",
        score.alias("match_score"),
        format_string("Source: %s | Target: %s | Diff: %s", *formatted_amounts).alias(
            "match_details"
        ),
    )


def _count_all_combinations(periods: DataFrame) -> DataFrame:
    """Count each pair's line-candidate combinations and its lines with at least one candidate."""
    sources = periods.selectExpr(*_AS_SOURCE, "lines")
    counterparts = periods.selectExpr(*_AS_COUNTERPART, "lines AS candidates")
    return (
        salted_join(sources, "entity1_code", counterparts, _MATCH_KEY)
        .groupBy(*PAIR_KEY)
        .agg(
            expr("sum(lines * candidates) AS combinations"),
            expr("sum(lines) AS matched_lines"),
        )
    )


def _count_matching_combinations(
    amount_counts: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Count each pair's combinations that offset exactly and those within tolerance, including the exact ones.

    Uses a sweep line over ascending amounts: an entity's lines enter the matching range at one boundary and leave it
    at another. The count is constant between adjacent boundaries, and intervals with a count of 0 are never joined.
    """
    event_specs = [
        (-tolerance, 1, 0),
        (0, 0, 1),
        (SMALLEST_AMOUNT, 0, -1),
        (tolerance + SMALLEST_AMOUNT, -1, 0),
    ]
    events = ", ".join(
        f"(amount + {offset}BD, lines * {close}, lines * {exact})"
        for offset, close, exact in event_specs
    )
    changes_expr = f"inline(array({events})) AS (border, close_change, exact_change)"
    boundaries = amount_counts.selectExpr(
        *_AS_COUNTERPART, changes_expr
    ).withColumnRenamed("border", "amount")
    source_amounts = amount_counts.selectExpr(*_AS_SOURCE, "-amount AS amount", "lines")
    ranked, boundaries = rank_points_and_boundaries(
        source_amounts, boundaries, _MATCH_KEY, "amount"
    )
    running_counts = with_preceding_sums(
        boundaries, _CANDIDATE_KEY, close="close_change", exact="exact_change"
    )
    ranges = with_nearest_non_null(
        running_counts, _CANDIDATE_KEY, "rank", before="start"
    ).filter("close > 0")
    return (
        join_rank_ranges(
            ranked,
            ranges.selectExpr(
                *_CANDIDATE_KEY, "start", "rank AS stop", "close", "exact"
            ),
            _MATCH_KEY,
        )
        .groupBy(*PAIR_KEY)
        .agg(
            expr("sum(lines * exact) AS exact_matches"),
            expr("sum(lines * close) AS close_matches"),
        )
    )
