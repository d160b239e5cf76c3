"""Fit a PCA whitening model to a DataFrame of vectors and apply it.

Fitting uses two passes, one for the mean and one for the scatter matrix, so vectors are centered before they are
multiplied. Each task computes a partial scatter matrix and Spark sums them element-wise, so the driver collects only
one d x d matrix, where d is the vector dimension.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, col, posexplode
from pyspark.sql.types import IntegralType

from closebook.llm.tasks import Columns, map_arrow_batches, distribute_library
from closebook.llm.whitening.eigen import decompose


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors with per-dimension ``sums``.

    ``components`` holds unit eigenvectors as columns, ordered by descending ``eigenvalues``. ``total_variance`` is the
    trace of the population covariance matrix. Sums are exact for integer vectors.
    """

    count: int
    sums: tuple[float, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row."""
        return _mean_center(vectors, self.count, self.sums) @ (
            self.components / np.sqrt(self.eigenvalues)
        )

    def to_json(self) -> str:
        """Serialize the model losslessly, so that new vectors can be projected into exactly the same space."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a model written by ``to_json``."""
        payload = json.loads(text)
        sums = tuple(payload["sums"])
        eigenvalues = np.array(payload["eigenvalues"])
        components = np.reshape(payload["components"], (len(sums), len(eigenvalues)))
        return cls(
            payload["count"], sums, components, eigenvalues, payload["total_variance"]
        )


def fit(df: DataFrame, column: str, components: int | None = None) -> Whitening:
    """Fit a whitening model to a vector column, keeping the top ``components`` (all by default).

    Rows are not deduplicated. Vectors are skipped if they are null, contain a null or non-finite element, or differ
    from the most common length (ties go to the longest). Zero-variance directions are dropped, so an empty DataFrame
    or a single point yields no components. Components with equal eigenvalues form an arbitrary orthogonal basis of
    their eigenspace.
    """
    count, sums = _count_and_sums(df, column)
    scatter = _compute_scatter_matrix(
        _filter_valid_vectors(df, column, len(sums)),
        column,
        len(sums),
        lambda batch: _mean_center(batch, count, sums),
    )
    covariance = scatter / max(count, 1)
    eigenvalues, eigenvectors = decompose(covariance)
    return Whitening(
        count,
        sums,
        eigenvectors[:, :components],
        eigenvalues[:components],
        float(covariance.trace()),
    )


def whiten(
    df: DataFrame, column: str, model: Whitening, output_column: str = "whitened"
) -> DataFrame:
    """Drop vectors that ``fit`` would skip and add whitened coordinates as ``output_column``, without a shuffle."""
    distribute_library(df.sparkSession)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        coordinates = model.apply(_as_matrix(vectors, len(model.sums)))
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * coordinates.shape[1], coordinates.ravel()
        )

    return _filter_valid_vectors(df, column, len(model.sums)).withColumn(
        output_column, project(column)
    )


def identity_error(df: DataFrame, column: str, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if empty."""

    def whiten_with_intercept(batch: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(batch)), model.apply(batch)])

    num_components = len(model.eigenvalues)
    moments = _compute_scatter_matrix(
        _filter_valid_vectors(df, column, len(model.sums)),
        column,
        num_components + 1,
        whiten_with_intercept,
    )
    if not (count := moments[0, 0]):
        return 0.0
    mean = moments[0, 1:] / count
    return float(
        np.abs(
            moments[1:, 1:] / count - np.outer(mean, mean) - np.eye(num_components)
        ).max(initial=0)
    )


def _filter_valid_vectors(
    df: DataFrame, column: str, dimension: int | None = None
) -> DataFrame:
    finite_df = df.filter(
        f"forall(`{column}`, entry -> abs(double(entry)) < double('infinity'))"
    )
    return (
        finite_df
        if dimension is None
        else finite_df.filter(array_size(column) == dimension)
    )


def _count_and_sums(df: DataFrame, column: str) -> tuple[int, tuple[float, ...]]:
    """Return the count and per-dimension sums of the valid vectors with the most common length."""
    length_counts = (
        _filter_valid_vectors(df, column)
        .groupBy(array_size(column).alias("dimension"))
        .count()
        .filter("dimension > 0")
    )
    count, dimension = length_counts.selectExpr(
        "max(struct(count, dimension))"
    ).first()[0] or (0, 0)
    is_integral = isinstance(df.schema[column].dataType.elementType, IntegralType)
    entries = _filter_valid_vectors(df, column, dimension).select(
        posexplode(column).alias("place", "entry")
    )
    sums = entries.groupBy("place").agg(
        F.sum(col("entry").cast("decimal(28)" if is_integral else "double"))
    )
    return count, tuple(
        int(total) if is_integral else total for _, total in sorted(sums.collect())
    )


def _mean_center(
    vectors: np.ndarray, count: int, sums: tuple[float, ...]
) -> np.ndarray:
    """Subtract the mean, integer part first, so that integer vectors with a large offset lose no precision."""
    integer_parts = [int(total / count) for total in sums]
    fractional_parts = [
        (total - count * integer_part) / count
        for total, integer_part in zip(sums, integer_parts, strict=True)
    ]
    return (
        vectors
        - np.array(integer_parts, np.result_type(vectors, np.int64))
        - np.array(fractional_parts)
    )


def _compute_scatter_matrix(
    df: DataFrame,
    column: str,
    dimension: int,
    transform: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the outer products of the vectors after ``transform``, which must return ``dimension`` elements per row."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scatter = np.zeros((dimension, dimension))
        for vectors in (batch[column] for batch in batches if len(batch)):
            transformed = transform(_as_matrix(vectors, len(vectors[0])))
            scatter += transformed.T @ transformed
        flat_indices = np.flatnonzero(np.tril(scatter))
        yield {"cell": flat_indices, "value": scatter.flat[flat_indices]}

    partial_sums = map_arrow_batches(
        df.select(column), aggregate_partition, "cell bigint, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    lower_triangle = np.zeros((dimension, dimension))
    lower_triangle.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return lower_triangle + np.tril(lower_triangle, -1).T


def _as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)
