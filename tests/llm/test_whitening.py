"""Tests for whitening against exact arithmetic and NumPy's eigensolver, on synthetic vectors."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbstone.llm.queries import whitened_embeddings
from kerbstone.llm.spectrum import (
    characteristic_polynomial,
    compute_eigenvectors,
    find_largest_roots,
)
from kerbstone.llm.whitening import QuantizationGrid, WhiteningModel, identity_error
from tests.comparing import rows
from tests.llm.made_up import EDGE_CASE_VECTORS, embeddings


def faddeev_leverrier_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    coefficients, product = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        product = matrix @ (
            product + coefficients[-1] * np.eye(len(matrix), dtype=object)
        )
        coefficients.append(-product.trace() // step)
    return coefficients


def make_gram_matrix(num_vectors, dimension, scale=9):
    vectors = (
        np.random.default_rng(dimension)
        .integers(-scale, scale, (num_vectors, dimension))
        .astype(object)
    )
    return vectors.T @ vectors


MATRICES = {
    "single": np.array([[7]], object),
    "zero": make_gram_matrix(0, 3),
    "huge": make_gram_matrix(30, 12, scale=2**60),
    "singular": make_gram_matrix(3, 8),
    "repeated roots and zero pivots": np.kron(
        make_gram_matrix(5, 3), np.eye(3, dtype=object)
    ),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigendecomposition_matches_reference(spark, name):
    matrix = MATRICES[name]
    float_matrix = MATRICES[name].astype(float)
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == faddeev_leverrier_polynomial(matrix)
    roots = find_largest_roots(polynomial, 99)
    eigenvalues = np.array(roots, float)
    eigenvectors = compute_eigenvectors(matrix, roots)
    assert len(roots) == np.linalg.matrix_rank(float_matrix)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(float_matrix)[::-1][: len(roots)], rel=1e-12
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(len(roots)), abs=1e-14)
    assert float_matrix @ eigenvectors / eigenvalues == pytest.approx(
        eigenvectors, abs=1e-13
    )


def test_resolves_roots_beyond_double_precision():
    near_degenerate = np.array([[10**18, 1], [1, 10**18]], object)
    assert list(
        map(round, find_largest_roots(faddeev_leverrier_polynomial(near_degenerate), 2))
    ) == [10**18 + 1, 10**18 - 1]
    ill_conditioned = np.array([[10**40 + 1, 10**40], [10**40, 10**40 + 1]], object)
    roots = find_largest_roots(faddeev_leverrier_polynomial(ill_conditioned), 2)
    assert (
        float(roots[1]) == 1
        and compute_eigenvectors(ill_conditioned, roots)[:, 1].sum() == 0
    )


def test_whitened_sample_matches_dense_eigendecomposition(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    points = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(int) + 1_000_000
    )
    count = len(points)
    centred = points - points.mean(axis=0)
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / count)
    )
    expected = (centred @ eigenvectors / np.sqrt(variances))[:, :32]

    result = whitened_embeddings(spark, sample_dir).toArrow()
    result = result.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: result[name].to_numpy().reshape(count, 32) for name in result.column_names
    }
    assert (actual["component"] == range(1, 33)).all() and (actual["n"] == count).all()
    assert (
        actual["deviation"].T
        == ((count * points - points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign(actual["whitened"][0] * expected[0])
    assert np.abs(actual["whitened"] * signs - expected).max() < 1e-8
    assert actual["explained"][-1] == pytest.approx(
        variances[:32] / variances.sum(), rel=1e-10
    )
    assert actual["identity_error"].max() < 1e-12


def test_whitening_is_robust_to_invalid_rows_outliers_and_partitioning(spark):
    inliers = np.random.default_rng(0).integers(-50, 50, (40, 4)).tolist()
    vectors = [*inliers, inliers[0], [0, 0, 0, 0], [2**40, -(2**39), 2**38, 2**40]]
    input_rows = [
        *enumerate([*vectors[1:], *EDGE_CASE_VECTORS, [1e30, 1, 1, 1]]),
        (None, vectors[0]),
    ]
    df = embeddings(spark, input_rows, "double")
    model, repartitioned_model = (
        WhiteningModel.fit(df.repartition(n), 9, QuantizationGrid(1, -(2**50)))
        for n in (1, 7)
    )
    assert np.array_equal(model.axes, repartitioned_model.axes) and model.count == len(
        vectors
    )

    whitened_df = model.apply(df)
    points = np.array(vectors, object)
    expected = ((len(points) * points - points.sum(axis=0)) ** 2).sum(axis=1)
    assert [deviation for _, deviation in rows(whitened_df.drop("whitened"))] == list(
        expected
    )
    assert (
        model.variances[0] > 1e18 * model.variances[3]
        and identity_error(whitened_df, 4) < 1e-4
    )
    assert identity_error(model.apply(df.where("vec_id < 9")), 4) > 0.5


@pytest.mark.parametrize(
    ("vectors", "components"), [([], 0), ([[1, 2]] * 2, 0), ([[1, 2], [3, 2]], 1)]
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    embeddings(spark, list(enumerate(vectors))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = rows(
        whitened_embeddings(spark, str(tmp_path)).select("whitened", "explained")
    )
    assert actual == [(-1, 1), (1, 1)] * components
