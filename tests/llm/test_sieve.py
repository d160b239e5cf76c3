import pytest

from closebook.llm.sieve import BitmapFilter
from tests.comparing import get_formatted_plan
from tests.llm.samples import sorted_rows


def collect_ids(rows):
    return [row.id for row in rows.collect()]


@pytest.mark.parametrize(("max_bitmaps", "most_strangers"), [(100, 0.04), (1, 0.2)])
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, max_bitmaps, most_strangers
):
    df = spark.range(50_000)
    bitmap_filter = BitmapFilter.of(df.filter("id < 5000"), "id", max_bitmaps)
    matched_ids, unmatched_ids = map(collect_ids, bitmap_filter.split(df))
    assert bitmap_filter.bitmaps.count() == min(5, max_bitmaps)
    assert sorted(matched_ids + unmatched_ids) == list(range(50_000))
    assert min(unmatched_ids) >= 5000
    assert len(matched_ids) - 5000 < most_strangers * 45_000


def test_split_handles_null_key_and_column_name_collisions_without_shuffle(
    spark, like_a_cluster
):
    df = spark.range(3).selectExpr(
        "nullif(id, 1) AS id", "'extra' AS number", "'extra' AS bits"
    )
    matched_df, unmatched_df = BitmapFilter.of(df.filter("id IS NULL"), "id").split(df)
    assert "hashpartitioning" not in get_formatted_plan(
        matched_df
    ) + get_formatted_plan(unmatched_df)
    assert sorted_rows(matched_df) == [(None, "extra", "extra")]
    assert sorted(collect_ids(unmatched_df)) == [0, 2]


def test_empty_filter_matches_nothing(spark):
    matched_df, unmatched_df = BitmapFilter.of(spark.range(0), "id").split(
        spark.range(10)
    )
    assert (matched_df.count(), unmatched_df.count()) == (0, 10)
