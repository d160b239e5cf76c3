import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from closebook.llm import exact_copies, queries
from tests.comparing import get_formatted_plan
from tests.llm.samples import (
    split_ascii_words,
    make_edge_case_documents,
    make_documents_df,
    run_reference_sql,
    sorted_rows,
)


def brute_force_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_ascii_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return sorted_rows(
        (doc_id, min(members)[2], len(members), rank == 0)
        for members in groups.values()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    )


def test_sample_matches_reference_sql(spark, sample):
    assert sorted_rows(queries.exact_duplicates(spark, sample)) == run_reference_sql(
        "exact_duplicates", sample
    )


def test_multi_round_merge_with_skew_ties_and_edge_cases_matches_brute_force(
    spark, like_a_cluster
):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(
                ["hot text", "hot  text", "h o t\ntext", f"t{n % 40}", f"t {n % 40}"]
            ),
        )
        for n in range(300)
    ]
    rows += [*make_edge_case_documents(), (None, "h o t\ttext")]
    result_df = exact_copies.find_exact_duplicates(
        make_documents_df(spark, rows, partitions=7), fan_in=2
    )
    assert sorted_rows(result_df.drop("digest")) == brute_force_duplicates(rows)


def test_distinguishes_texts_with_same_digest_length_and_checksum(spark):
    # "plumless" and "buckeroo" have the same CRC-32.
    rows = list(
        enumerate(
            ["plumless", "buckeroo", "buck eroo", "plumless", "plumless", "distinct"]
        )
    )
    result_df = exact_copies.find_exact_duplicates(
        make_documents_df(spark, rows), digest=lambda text: lit(b"same")
    )
    assert sorted_rows(result_df.drop("digest")) == brute_force_duplicates(rows)


@pytest.mark.parametrize(
    ("runs", "fan_in", "rounds"), [(1, 8, 1), (8, 8, 1), (9, 8, 2), (7, 2, 3)]
)
def test_each_merge_round_uses_one_shuffle_and_sort_aggregation(
    spark, runs, fan_in, rounds
):
    column_exprs = [
        f"id % {3 + n} AS {name}"
        for n, name in enumerate(["digest", "n_bytes", "checksum", "n_chars"])
    ]
    entries_df = spark.range(100).selectExpr(
        f"int(id % {runs}) AS run", "struct(id) AS identity", *column_exprs
    )
    plan = (
        exact_copies.merge_runs(entries_df, runs, fan_in)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("Exchange"), plan.count("SortAggregate")) == (rounds, 2 * rounds)


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(
    spark, like_a_cluster
):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    deduplicated_df = exact_copies.drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        get_formatted_plan(deduplicated_df).count("hashpartitioning") == 2
    )  # One shuffle each for the rows and the keep/drop flags.
    assert deduplicated_df.count() == sum(
        row[3] for row in brute_force_duplicates(make_edge_case_documents())
    )


def test_prefilter_false_positives_are_not_dropped(spark):
    docs_df = spark.range(4000).selectExpr("id AS doc_id", "string(id % 3000) AS text")
    assert sorted_rows(
        exact_copies.drop_exact_duplicates(docs_df.union(docs_df.filter("doc_id = 7")))
    ) == [(n, str(n)) for n in range(3000)]


def test_long_texts_are_compared_without_truncation(spark):
    prefix = "a long text " * 500_000
    rows = list(enumerate([prefix + "x", prefix + "y", prefix + " x"]))
    assert sorted_rows(
        exact_copies.find_exact_duplicates(make_documents_df(spark, rows)).drop(
            "digest"
        )
    ) == brute_force_duplicates(rows)


def test_empty_table(spark):
    assert exact_copies.find_exact_duplicates(make_documents_df(spark, [])).count() == 0
