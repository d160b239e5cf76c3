import math

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm import queries
from closebook.llm.whitening import grid, model
from closebook.llm.whitening.eigen import decompose, pivoted_cholesky
from tests.llm.samples import sorted_rows, table

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [None, 0.0, 0.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
]


def make_embeddings_df(spark, vectors, element_type=pa.float64()):
    df = table(
        spark, enumerate(vectors), vec_id=pa.int64(), embedding=pa.list_(element_type)
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in "whitened entry cell dimension count total".split()
        ),
    )


def assert_matches_numpy(result_df, vectors):
    points = {
        key: tuple(math.floor(64 * entry) + 10**6 for entry in vector)
        for key, vector in sorted(vectors.items())
    }
    distinct_points = np.array(list(set(points.values())))
    all_points = np.array(list(points.values()))
    covariance = np.cov(distinct_points.T, bias=True)
    num_components = min(np.linalg.matrix_rank(covariance), 16)
    eigenvalues, eigenvectors = (
        part[..., ::-1][..., :num_components] for part in np.linalg.eigh(covariance)
    )
    deviations = (
        (len(distinct_points) * all_points - distinct_points.sum(axis=0)) ** 2
    ).sum(axis=1)
    actual = sorted_rows(result_df)
    assert [row[:4] for row in actual] == [
        (key, component + 1, len(distinct_points), deviation)
        for key, deviation in zip(points, deviations, strict=True)
        for component in range(num_components)
    ]
    whitened, explained_variance_ratio, errors = np.array(
        [row[4:] for row in actual]
    ).T.reshape(3, -1, num_components)
    expected = (
        (all_points - distinct_points.mean(axis=0))
        @ eigenvectors
        / np.sqrt(eigenvalues)
    )
    assert np.allclose(
        whitened,
        expected * np.sign((whitened * expected).sum(axis=0)),
        rtol=0,
        atol=1e-8,
    )
    assert np.allclose(
        explained_variance_ratio, eigenvalues / covariance.trace(), rtol=1e-10
    )
    assert len(set(errors.flat)) == 1 and errors.max() < 1e-10


@pytest.mark.parametrize(
    ("points", "dimension"), [(200, 33), (12, 40), (2, 5), (1, 3), (50, 1)]
)
def test_decomposition_matches_numpy_at_any_rank(points, dimension):
    data = np.random.default_rng(points).normal(size=(points, dimension))
    scatter = (data - data.mean(axis=0)).T @ (data - data.mean(axis=0))
    rank = min(points - 1, dimension)
    factor = pivoted_cholesky(scatter)
    assert np.allclose(factor @ factor.T, scatter)
    assert np.count_nonzero(factor, axis=0).tolist() == list(
        range(dimension, dimension - rank, -1)
    )
    eigenvalues, eigenvectors = decompose(scatter)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(scatter)[::-1][:rank], rel=1e-11
    )
    assert np.allclose(
        scatter @ eigenvectors, eigenvectors * eigenvalues
    ) and np.allclose(eigenvectors.T @ eigenvectors, np.eye(rank))


def test_preserves_relative_accuracy_for_small_and_repeated_eigenvalues():
    scales = np.array([1e-12, 1, 1e-6, 1e6])
    eigenvalues, eigenvectors = decompose((np.eye(4) + 0.3) * np.outer(scales, scales))
    assert eigenvalues.prod() == pytest.approx(
        2.2 * scales.prod() ** 2, rel=1e-12, abs=0
    )
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(4), rtol=0, atol=1e-14)
    assert decompose(np.eye(3) + 1)[0] == pytest.approx([4, 1, 1])


def test_sample_matches_numpy(spark, sample):
    vectors = dict(
        queries.read(spark, sample, "embeddings")["vec_id", "embedding"].collect()
    )
    assert_matches_numpy(queries.whitened_embeddings(spark, sample), vectors)


def test_drops_invalid_vectors_and_deduplicates_before_fitting(
    spark, tmp_path, like_a_cluster
):
    coplanar_vectors = [
        [0.5, -0.25, 7.0],
        [0.501, -0.25, 7.0],
        [-1.0, 2.0, 7.0],
        [3.0, 0.125, 7.0],
        *[[0.0, 0.0, 7.0]] * 40,
    ]
    make_embeddings_df(
        spark, [*coplanar_vectors, *INVALID_VECTORS, [1e30, 0.0, 0.0]]
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_numpy(
        queries.whitened_embeddings(spark, tmp_path), dict(enumerate(coplanar_vectors))
    )


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 3])
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    make_embeddings_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, tmp_path).collect() == []


def test_whitens_unquantized_floats_and_measures_identity_error(spark):
    data = (
        np.random.default_rng(0).normal(size=(300, 3))
        @ [[1, 2, 0], [0, 1, 5], [0, 0, 0.1]]
        + 100
    )
    df = make_embeddings_df(spark, [*data.tolist(), *INVALID_VECTORS], pa.float32())
    fitted_model = model.fit(df, "embedding")
    whitened = np.array(
        [row.whitened for row in model.whiten(df, "embedding", fitted_model).collect()]
    )
    assert whitened.shape == (300, 3) and np.allclose(
        whitened.T @ whitened / 300, np.eye(3)
    )
    assert model.identity_error(
        make_embeddings_df(spark, (2 * data).tolist()), "embedding", fitted_model
    ) == pytest.approx(3, 1e-3)


def test_large_offset_preserves_precision_and_deviation_is_null_on_int64_overflow(
    spark,
):
    df = make_embeddings_df(spark, [[2**61 + delta] for delta in (0, 1, 5)], pa.int64())
    fitted_model = model.fit(df, "embedding")
    assert fitted_model.eigenvalues == pytest.approx([14 / 3], rel=1e-12)
    deviation = grid.exact_deviation("embedding", fitted_model.count, fitted_model.sums)
    assert sorted_rows(df.select(deviation)) == [(9,), (36,), (81,)]
    assert sorted_rows(
        make_embeddings_df(spark, [[0]], pa.int64()).select(deviation)
    ) == [(None,)]


@pytest.mark.parametrize("count", [0, 1, 50])
def test_model_json_round_trip_gives_identical_output(spark, count):
    rng = np.random.default_rng(3)
    fitted_model = model.fit(
        make_embeddings_df(spark, rng.normal(size=(count, 4)).tolist()),
        "embedding",
        components=3,
    )
    restored_model = model.Whitening.from_json(fitted_model.to_json())
    unseen_vectors = rng.normal(size=(5, len(fitted_model.sums)))
    assert np.array_equal(
        restored_model.apply(unseen_vectors), fitted_model.apply(unseen_vectors)
    )
    assert np.array_equal(restored_model.explained, fitted_model.explained)
