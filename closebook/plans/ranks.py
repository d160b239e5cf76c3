"""Point-in-interval joins whose cost scales with output size, regardless of interval width.

Points and interval boundaries are ranked by value within each group in a single sort. Each interval then becomes a
range of ranks, so its match count is known before the join. Its points are read as slices of a few sorted blocks,
without scanning any others.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from closebook.plans.ordering import stage_sorted_slices, with_preceding_sums
from closebook.plans.staging import stage

BLOCK_POINTS = 256
ROWS_PER_TASK = 1 << 22


def rank_points_and_boundaries(
    points: DataFrame, boundaries: DataFrame, group_cols: list[str], value: str
) -> tuple[DataFrame, DataFrame]:
    """Return both inputs with a ``rank``, the number of preceding points in the group. Boundaries sort first on ties.

    Pass the ranked points to ``join_rank_ranges``. The boundaries are returned in slices, sorted by value.
    """
    packed_points = points.select(
        *group_cols, value, struct(*points.drop(*group_cols).columns).alias("point")
    )
    sliced = stage_sorted_slices(
        packed_points.unionByName(boundaries, allowMissingColumns=True),
        [*group_cols, value, "point"],
    )
    ranked = stage(
        with_preceding_sums(sliced, group_cols, rank="int(point IS NOT NULL)")
    )
    return ranked.filter("point IS NOT NULL"), ranked.filter("point IS NULL").drop(
        "point"
    )


def join_rank_ranges(
    ranked_points: DataFrame, ranges: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Join each range to the points in its group where ``start <= rank < stop``.

    Output rows are exploded only after the last shuffle, and the task count scales with the total size of the ranges.
    """
    ranges = stage(ranges.filter("start < stop"))
    expected_rows = ranges.selectExpr("ifnull(sum(stop - start), 0)").first()[0]
    num_partitions = max(
        expected_rows // ROWS_PER_TASK + 1,
        ranges.sparkSession.sparkContext.defaultParallelism,
    )
    join_keys = [*group_cols, "block"]
    blocks = (
        ranked_points.withColumn("block", expr(f"rank DIV {BLOCK_POINTS}"))
        .repartition(num_partitions, *join_keys)
        .groupBy(*join_keys)
        .agg(expr("sort_array(collect_list(struct(rank, point))).point AS points"))
    )
    block_ids = f"sequence(start DIV {BLOCK_POINTS}, (stop - 1) DIV {BLOCK_POINTS})"
    offset = f"greatest(start - block * {BLOCK_POINTS}, 0)"
    length = f"least(stop - block * {BLOCK_POINTS}, {BLOCK_POINTS}) - {offset}"
    return (
        ranges.selectExpr("*", f"explode({block_ids}) AS block")
        .repartition(num_partitions, *join_keys)
        .join(blocks, join_keys)
        .selectExpr(
            *ranges.columns, f"inline(slice(points, int({offset}) + 1, int({length})))"
        )
        .drop("start", "stop")
    )
