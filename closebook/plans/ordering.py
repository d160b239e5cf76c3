"""Row numbering and other window operations for groups that are too large for one task.

A window function processes each group in a single task. These helpers instead split the rows into
evenly sized partitions, called slices, regardless of group boundaries. Each slice is processed
separately, and only per-slice aggregates are shared between them.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from closebook.plans.joins import skew_join
from closebook.plans.staging import stage

SLICE_COLUMNS = ["slice", "place"]

# monotonically_increasing_id() stores the row index within the partition in its lower 33 bits.
ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {(1 << 33) - 1}"

SortOrder = Sequence[str | Column]


def stage_sorted_slices(rows: DataFrame, order: SortOrder = ()) -> DataFrame:
    """Stage ``rows`` sorted by ``order``, adding the partition id (``slice``) and row index within it (``place``).

    Staging materializes both columns so that recomputing a task cannot change them. Slices are
    evenly sized as long as the sort key is unique.
    """
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(
        rows.selectExpr(
            "*", "spark_partition_id() AS slice", f"{ROW_INDEX_IN_PARTITION} AS place"
        )
    )


def number_slices(
    sliced: DataFrame, output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number the output of ``stage_sorted_slices`` consecutively from ``after + 1``. Also return the row count."""
    row_counts = dict(
        sliced.groupBy("slice").count().collect()
    )  # One row per task of the staging write.
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=after + 1,
        )
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[slice]"
    return sliced.withColumn(output_col, F.expr(f"{offset_expr} + place")), sum(
        row_counts.values()
    )


def number_rows(
    rows: DataFrame, output_col: str, order: SortOrder = (), after: int = 0
) -> DataFrame:
    """Number rows consecutively from ``after + 1``. No shuffle is needed if ``order`` is empty."""
    numbered, _ = number_slices(stage_sorted_slices(rows, order), output_col, after)
    return numbered.drop(*SLICE_COLUMNS)


def number_rows_within_group(
    rows: DataFrame, output_col: str, group_cols: list[str], order: SortOrder
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` over a window."""
    numbered = number_rows(rows, "overall", [*group_cols, *order])
    return renumber_per_group(numbered, "overall", group_cols, output_col).drop(
        "overall"
    )


def renumber_per_group(
    numbered: DataFrame, number_col: str, group_cols: list[str], output_col: str
) -> DataFrame:
    """Convert consecutive global row numbers, ordered by group, to row numbers that start at 1 in each group."""
    group_offsets = stage(
        numbered.groupBy(*group_cols).agg(F.expr(f"min({number_col}) AS group_first"))
    )
    return skew_join(numbered, group_offsets, group_cols).selectExpr(
        *numbered.columns, f"int({number_col} - group_first + 1) AS {output_col}"
    )


def with_nearest_non_null(
    sliced: DataFrame,
    group_cols: list[str],
    value: str,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Add the previous and next non-null ``value`` within each group.

    ``sliced`` must come from ``stage_sorted_slices``, sorted by ``group_cols`` first. ``before`` and ``after``
    name the output columns. If ``value`` is never null, they are equivalent to ``lag`` and ``lead``.
    """
    directions = {
        name: direction
        for name, direction in ((before, "ASC"), (after, "DESC"))
        if name
    }
    slice_keys = [*group_cols, "slice"]

    def last_non_null(expr: str, partition_cols: list[str], order: str) -> str:
        return f"last({expr}, true) {_preceding_rows_window(partition_cols, order)}"

    def boundary_value(direction: str) -> str:
        return f"{'max_by' if direction == 'ASC' else 'min_by'}({value}, IF(({value}) IS NULL, NULL, place))"

    # Only groups that span a slice boundary carry a value over, so this has at most two rows per slice.
    carryover = stage(
        sliced.groupBy(*slice_keys)
        .agg(
            *(
                F.expr(f"{boundary_value(direction)} AS {name}")
                for name, direction in directions.items()
            )
        )
        .selectExpr(
            *slice_keys,
            *(
                f"{last_non_null(name, group_cols, f'slice {direction}')} AS {name}"
                for name, direction in directions.items()
            ),
        )
        .dropna("all", subset=list(directions))
    )
    return repartition_by_slice(
        skew_join(sliced, carryover, slice_keys, "left"), sliced
    ).selectExpr(
        *sliced.columns,
        *(
            f"coalesce({last_non_null(value, slice_keys, f'place {direction}')}, {name}) AS {name}"
            for name, direction in directions.items()
        ),
    )


def with_preceding_sums(
    sliced: DataFrame, group_cols: list[str], **values: str
) -> DataFrame:
    """Add a per-group running total for each keyword's expression, excluding the current row. Nulls count as 0.

    ``sliced`` must come from ``stage_sorted_slices``, sorted by ``group_cols`` first.
    """
    slice_keys = [*group_cols, "slice"]
    carryover = stage(
        sliced.groupBy(*slice_keys)
        .agg(*(F.expr(f"sum({value}) AS {name}") for name, value in values.items()))
        .selectExpr(
            *slice_keys,
            *(
                f"sum({name}) {_preceding_rows_window(group_cols, 'slice')} AS {name}"
                for name in values
            ),
        )
        .dropna("all", subset=list(values))
    )
    slice_window = _preceding_rows_window(slice_keys, "place")
    return repartition_by_slice(
        skew_join(sliced, carryover, slice_keys, "left"), sliced
    ).selectExpr(
        *sliced.columns,
        *(
            f"ifnull(sum({value}) {slice_window}, 0) + ifnull({name}, 0) AS {name}"
            for name, value in values.items()
        ),
    )


def repartition_by_slice(rows: DataFrame, sliced: DataFrame) -> DataFrame:
    """Repartition ``rows``, derived from ``sliced``, for per-slice window functions."""
    # Hash partitioning would put several slices in one task. Each slice was written as one file.
    return rows.repartitionById(len(sliced.inputFiles()) + 1, "slice")


def top_n_per_group(
    rows: DataFrame, rank_col: str, group_cols: list[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their rank in ``rank_col``.

    Spark applies limits of up to 1,000 in each task before the shuffle, so a large group is never
    shuffled to a single task in full.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {limit:d}")


def _preceding_rows_window(partition_cols: list[str], order: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order} {frame})"
