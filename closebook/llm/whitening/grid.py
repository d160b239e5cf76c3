"""Quantize embeddings to an integer grid so that near-identical vectors coincide and sums are exact."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_MAX_COORDINATE = 2.0**62


@dataclass(frozen=True)
class Grid:
    """A quantization grid that maps a vector element ``c`` to ``floor(steps_per_unit * c) + origin``."""

    steps_per_unit: int
    origin: int = 0


def quantize(df: DataFrame, column: str, grid: Grid) -> DataFrame:
    """Replace the vectors in ``column`` with their integer grid coordinates.

    Drops rows whose vector is null or has an element that is null, non-finite or at least 2^62 steps in magnitude.
    """
    scaled_expr = f"double(entry) * {grid.steps_per_unit:d}"
    valid_df = df.filter(
        f"forall(`{column}`, entry -> abs({scaled_expr}) < {_MAX_COORDINATE}D)"
    )
    return valid_df.withColumn(
        column,
        expr(f"transform(`{column}`, entry -> floor({scaled_expr}) + {grid.origin:d})"),
    )


def exact_deviation(column: str, count: int, sums: Iterable[int]) -> Column:
    """Return a point's squared distance from the mean of ``count`` points, scaled by ``count`` squared.

    The result is null on 64-bit overflow, which starts to occur at tens of millions of points.
    """
    sums_expr = f"array({', '.join(f'CAST({total} AS DECIMAL(38))' for total in sums)})"
    deviations_expr = f"zip_with(`{column}`, {sums_expr}, (entry, total) -> try_cast({count}BD * entry - total AS BIGINT))"
    return expr(
        f"aggregate({deviations_expr}, 0L, (so_far, gap) -> try_add(so_far, try_multiply(gap, gap)))"
    )
