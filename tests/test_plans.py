"""Test the query plan helpers against brute-force results, on the code paths used for large inputs."""

import random
import re
from collections import Counter
from itertools import groupby, pairwise, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from closebook import Refused
from closebook.plans import joins, ranks, stripes
from closebook.plans.chains import find_chain_ends, follow_links, compute_chain_paths
from closebook.plans.locating import (
    FileSelection,
    build_key_range_filter,
    find_rows_with_source_file,
)
from closebook.plans.ordering import (
    stage_sorted_slices,
    number_rows,
    number_rows_within_group,
    with_nearest_non_null,
)
from closebook.plans.partitions import PartitionSet, prune_partitions
from closebook.plans.staging import (
    run_concurrently,
    get_shared_folder,
    stage,
    stage_result,
    staging_scope,
)
from tests.comparing import get_formatted_plan
from tests.rows import values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_cyclic_graph() -> dict[int, int | None]:
    """Build a graph with a long chain, a long cycle with a tail, and random links, some null or dangling."""
    rng = random.Random(3)
    chain = {node: node - 1 for node in range(1, 90)} | {0: None}
    cycle = {node: 100 + (node - 99) % 70 for node in range(100, 170)} | {
        node: node - 1 for node in range(170, 190)
    }
    return (
        chain
        | cycle
        | {node: rng.choice([None, node, *range(200, 270)]) for node in range(200, 260)}
    )


def traverse_links(links: dict, start: int) -> tuple[list[int], int | None]:
    visited, node = [], start
    while node in links and node not in visited:
        visited.append(node)
        node = links[node]
    return visited, node


def test_compute_chain_paths_handles_deep_chains_and_cycles(spark):
    links = make_cyclic_graph()
    nodes_df = spark.createDataFrame(
        list(links.items()), "id BIGINT, link BIGINT"
    ).selectExpr("*", "-id AS negated")
    expected = []
    for node in sorted(links):
        visited, end = traverse_links(links, node)
        expected.append((node, visited, [-node_id for node_id in visited], end is None))
    assert (
        values(compute_chain_paths(nodes_df), "id", "ids", "negated", "link IS NULL")
        == expected
    )


def test_find_chain_ends_distinguishes_terminal_nodes_from_cycles(spark):
    links = {
        node: link for node, link in make_cyclic_graph().items() if link is not None
    }
    expected = []
    for node in sorted(links):
        visited, end = traverse_links(links, node)
        expected.append(
            (node, None, None) if end in links else (node, end, len(visited))
        )
    assert (
        values(
            find_chain_ends(
                spark.createDataFrame(list(links.items()), "id BIGINT, link BIGINT")
            )
        )
        == expected
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with most rows in group 0 and mostly null values."""
    return spark.range(600, numPartitions=5).selectExpr(
        "id",
        "IF(pmod(hash(id), 10) < 8, 0, nullif(id % 4, 1)) AS grp",
        "IF(id % 170 = 9, id, NULL) AS value",
    )


def test_splits_skewed_group_into_even_slices(lopsided):
    sizes = values(
        stage_sorted_slices(lopsided, ["grp", "id"]).groupBy("slice").count(), "count"
    )
    assert len(sizes) == 8
    assert max(sizes) < 2 * min(sizes)


def test_number_rows_leaves_no_gaps(lopsided):
    assert values(number_rows(lopsided, "n", after=10), "n") == list(range(11, 611))
    assert values(number_rows(lopsided, "n", [desc("id")]), "id + n") == [600] * 600
    assert number_rows(lopsided.filter("id < 0"), "n", ["id"]).count() == 0


def test_number_rows_within_group_matches_row_number_window(lopsided):
    numbered_df = number_rows_within_group(lopsided, "n", ["grp"], ["id"])
    assert values(numbered_df, "id", "n") == values(
        lopsided, "id", "row_number() OVER (PARTITION BY grp ORDER BY id)"
    )


def test_finds_nearest_non_null_across_all_null_slices(lopsided):
    result_df = with_nearest_non_null(
        stage_sorted_slices(lopsided, ["grp", "id"]),
        ["grp"],
        "value",
        before="below",
        after="above",
    )
    expected = []
    for _, group_rows in groupby(
        values(lopsided, "grp", "id", "value"), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        non_nulls = [value for _, _, value in group_rows if value is not None]
        for _, row_id, _ in group_rows:
            below = max((value for value in non_nulls if value < row_id), default=None)
            expected.append(
                (
                    row_id,
                    below,
                    min((value for value in non_nulls if value > row_id), default=None),
                )
            )
    assert values(result_df, "id", "below", "above") == sorted(expected)


@pytest.mark.parametrize("key", ["hot_id", "hot_code"])
def test_skew_join_lets_aqe_split_hot_key_between_aggregations(spark, configure, key):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        }
    )
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", f"IF(id % 10 < 8, 0, id) AS {key}"
    )
    result_df = (
        joins.skew_join(df, df.groupBy(key).count(), [key])
        .groupBy(key, "id")
        .agg(F.max("count"))
    )
    assert len(result_df.collect()) == 50_000
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("named", [0, 3, 1001])
def test_partition_set_filters_rows_for_any_partition_count(spark, named):
    df = spark.range(-5, 2000).selectExpr("id", "id DIV 3 AS a", "id % 3 AS b")
    partitions = PartitionSet.of(df.filter(f"id BETWEEN -1 AND {named - 2}"), "a", "b")
    assert values(df.filter(partitions.condition), "id") == list(range(-1, named - 1))


@pytest.mark.parametrize("columns", [["a_id"], ["a_id", "b_id"]])
@pytest.mark.parametrize(("unknown", "is_joined"), [(0, False), (50_000, True)])
def test_prune_partitions_falls_back_to_join_for_many_unmatched_keys(
    spark, columns, unknown, is_joined
):
    table_df = spark.range(60).selectExpr(
        "id", "nullif(id DIV 2, 9) AS a_id", "id DIV 2 % 3 AS b_id"
    )
    unmatched_df = spark.range(100, 100 + unknown).selectExpr("id", "id", "id")
    pruned_df = prune_partitions(
        table_df, table_df.filter("id IN (2, 7, 18)").union(unmatched_df), *columns
    )
    assert values(pruned_df, "id") == [2, 3, 6, 7]
    assert ("Join" in get_formatted_plan(pruned_df)) == is_joined


def test_salted_join_distributes_single_key_across_tasks(spark):
    entities_df = spark.range(2000, numPartitions=1).selectExpr("1 AS key", "id")
    pairs_df = joins.salted_join(
        entities_df, "id", entities_df.toDF("key", "other"), ["key"]
    )
    rows_per_task = values(pairs_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == 2000**2
    assert len(rows_per_task) >= spark.sparkContext.defaultParallelism // 2


@pytest.mark.parametrize("kind", ["BIGINT", "INT"])
def test_skew_join_by_hash_matches_regular_join(spark, kind):
    df = spark.createDataFrame(
        [(1, 2), (1, 2), (2, 1), (None, 1), (1, None)], f"a {kind}, b {kind}"
    )
    lookup_df = spark.createDataFrame(
        [(1, 2, 10), (1, 2, 20), (None, 1, 30)], "a BIGINT, b BIGINT, found INT"
    )
    joined_df = joins.skew_join(df, lookup_df, ["a", "b"], "left", by_hash=True)
    assert values(joined_df, "ifnull(found, 0)") == [0, 0, 10, 10, 20, 20, 30]


def test_join_ranges_matches_nested_loop_join(spark):
    points = [-(2**62), -7, -1, 0, 0, 3, 1000, 2**62]
    ranges = list(product([None, -(2**63), -8, 0, 4], [None, -1, 3, 2**63 - 1]))
    joined_df = joins.join_ranges(
        spark.createDataFrame([(point,) for point in [*points, None]], "p BIGINT"),
        col("p"),
        spark.createDataFrame(
            [(index, *bounds) for index, bounds in enumerate(ranges)],
            "r INT, a BIGINT, z BIGINT",
        ),
        col("a"),
        col("z"),
    )
    assert values(joined_df, "r", "p") == [
        (index, point)
        for (index, (low, high)), point in product(enumerate(ranges), points)
        if (low is None or low <= point) and (high is None or point <= high)
    ]


def test_match_patterns_agrees_with_brute_force(spark):
    def matches_like_pattern(pattern: str, text: str) -> bool:
        regex_by_token = {"%": ".*", "_": ".", "\\": "(?!)"}
        tokens = re.findall(r"\\.|.", pattern, re.DOTALL)
        regex = "".join(
            regex_by_token.get(token, re.escape(token[-1])) for token in tokens
        )
        return bool(re.fullmatch(regex, text, re.DOTALL))

    def generate_strings(alphabet: str, max_length: int) -> list[str]:
        return [
            "".join(chars)
            for length in range(max_length + 1)
            for chars in product(alphabet, repeat=length)
        ]

    patterns = generate_strings("a𝒳%_\\", 4)
    texts = generate_strings("a𝒳_\\\n", 3)
    matches_df = joins.match_patterns(
        spark.createDataFrame(
            [(pattern,) for pattern in [*patterns, None, "a%"]], "p STRING"
        ),
        "p",
        spark.createDataFrame([(text,) for text in texts], "t STRING"),
        "t",
    )
    assert values(matches_df) == sorted(
        pair for pair in product(patterns, texts) if matches_like_pattern(*pair)
    )


def test_report_grid_has_every_cell_once(spark):
    grid_df = joins.build_report_grid(
        spark.range(100), "id", spark.range(3).toDF("heading")
    )
    assert values(grid_df) == list(product(range(100), range(3)))


def test_staging_uses_shared_folder_and_scope_cleans_up_only_its_own_files(spark):
    def stage_file() -> Path:
        return Path(stage(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    unscoped_file = stage_file()
    with staging_scope(spark):
        [scoped_file] = run_concurrently(spark, stage_file)
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(Refused, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_stage_result_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(stage(spark.range(3)))
        return intermediate_dfs[0].selectExpr("id + 1 AS id")

    assert values(stage_result(spark, compute), "id") == [1, 2, 3]
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


def test_follow_links_traverses_cycles_and_stops_at_terminal_nodes(spark):
    links = make_cyclic_graph()
    nodes_df = spark.createDataFrame(
        list(links.items()), "id bigint, link bigint"
    ).selectExpr("*", "array(id) AS passed")

    def walk(node: int | None, steps: int) -> list[int]:
        return [node, *walk(links[node], steps - 1)] if steps and node in links else []

    assert values(follow_links(stage(nodes_df), 7), "id", "passed") == sorted(
        (node, walk(node, 7)) for node in links
    )


def test_salt_buckets_are_balanced_and_assign_same_ids_under_any_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(stripes, "MOST_ROWS", 5000)
    df = spark.range(30_000).selectExpr("id", "IF(id < 20000, 0, id % 4) AS part")
    buckets = stripes.SaltBuckets.of(
        df.filter("part < 3").groupBy("part").count()
    )  # Omit one partition from the counts.

    def assign_ids(source_df) -> list[tuple]:
        salted_df = buckets.deal(source_df, "id")
        return values(
            buckets.number(salted_df, "new_id", ["part", "id"], after=70),
            "new_id",
            "id",
            "stripe",
        )

    actual = assign_ids(df)
    assert actual == assign_ids(df.orderBy(desc("id")).repartition(3))
    assert (
        len({new_id for new_id, _, _ in actual}) == 30_000
        and 70 < actual[0][0] < actual[-1][0] < 45_000
    )
    assert max(Counter(bucket for *_, bucket in actual).values()) < 6000


def test_salt_bucket_count_rounds_up_to_multiple_of_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    buckets = stripes.SaltBuckets.of(
        spark.range(1).selectExpr("id", f"{cores * stripes.MOST_ROWS + 1}L AS count")
    )
    assert buckets.count == 2 * cores and buckets.rows < 0.51 * stripes.MOST_ROWS


def test_join_rank_ranges_matches_points_to_containing_intervals(spark, monkeypatch):
    monkeypatch.setattr(ranks, "BLOCK_POINTS", 4)
    rng = random.Random(2)
    points = [
        (rng.choice([0, 0, 1]), rng.randrange(20), point_id) for point_id in range(150)
    ]
    boundaries = [
        (g, curve, value)
        for g, curve in product(range(3), range(4))
        for value in rng.sample(range(22), 5)
    ]
    ranked_points, sliced_boundaries = ranks.rank_points_and_boundaries(
        spark.createDataFrame(points, "g int, value int, number int"),
        spark.createDataFrame(boundaries, "g int, curve int, value int"),
        ["g"],
        "value",
    )
    intervals_df = with_nearest_non_null(
        sliced_boundaries, ["g", "curve"], "rank", before="start"
    )
    joined_df = ranks.join_rank_ranges(
        ranked_points,
        intervals_df.selectExpr("g", "curve", "value AS high", "start", "rank AS stop"),
        ["g"],
    )
    assert values(joined_df, "number", "curve", "high") == sorted(
        (point_id, low[1], high[2])
        for low, high in pairwise(sorted(boundaries))
        for g, value, point_id in points
        if low[:2] == high[:2] and g == low[0] and low[2] <= value < high[2]
    )


def test_key_lookup_pushes_down_range_filters(spark, tmp_path):
    spark.range(10_000, numPartitions=10).toDF("parent_id").write.parquet(
        str(tmp_path / "children")
    )
    table_df = spark.read.parquet(str(tmp_path / "children"))
    keys_df = spark.range(2500, 3500, 2).toDF("parent_id")
    assert table_df.filter(build_key_range_filter(keys_df)).count() < 1000
    matched_df = find_rows_with_source_file(table_df, keys_df.union(keys_df))
    assert "GreaterThanOrEqual(parent_id,2500)" in get_formatted_plan(matched_df)
    assert values(matched_df, "parent_id") == values(keys_df, "parent_id")
    files = FileSelection.of(table_df, matched_df)
    assert len(files.chosen) == 2 and files.chosen < files.every
