"""Whitened coordinates against a dense eigenvalue decomposition."""

import numpy as np
import pytest

from quarry.llm.spectrum import count_below, leading_eigenpairs
from quarry.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, id string"


def with_eigenvalues(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    matrix = turn * np.array(values) @ turn.T
    return (matrix + matrix.T) / 2


def test_counts_below_a_shift():
    values = [9.0, 4.0, 4.0, 1.0, 0.5, 0.0, 0.0]
    matrix = with_eigenvalues(values)
    for shift in (-1.0, 0.25, 0.75, 3.9, 4.1, 10.0):
        assert count_below(matrix, shift) == sum(v < shift for v in values)
    assert count_below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [2, 2 - 1e-9, 1, 0, 0], [1, 0, 0, 0, 0], [7]])
def test_leading_pairs(values):
    matrix = with_eigenvalues([float(v) for v in values])
    found, vectors = leading_eigenpairs(matrix, 4)
    wanted = [v for v in values if v > 0][:4]
    assert found == pytest.approx(wanted, abs=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_no_variance_has_no_components():
    assert leading_eigenpairs(np.zeros((3, 3)), 3)[1].shape == (3, 0)


def test_whitening_equals_dense_algebra(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 6)) @ np.diag([3, 2, 1, 0.5, 0.4, 0.3])).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(k, v.tolist(), "x", "y") for k, v in enumerate(vectors)]
    odd = [(900, None, "x", "y"), (901, [], "x", "y"), (902, [1.0, None] + [0.0] * 4, "x", "y")]
    odd += [(903, [float("nan")] * 6, None, None), (904, [float("inf")] + [0.0] * 5, "x", "y"), (905, [1.0, 2.0], "x", "y")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA), "vec_id", "embedding", 3).toPandas().sort_values("vec_id")
    assert got.vec_id.tolist() == list(range(300)) and set(got.n) == {300}

    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    apart = 300 * x - x.sum(axis=0)
    assert got.deviation.tolist() == (apart**2).sum(axis=1).tolist()
    covariance = (apart / 300).T @ (apart / 300) / 300
    values, axes = np.linalg.eigh(covariance)
    expected = (apart / 300) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    coordinates = np.array(got.whitened.tolist())
    sides = np.sign((coordinates * expected).sum(axis=0))
    assert np.allclose(coordinates * sides, expected, atol=1e-9)
    assert np.allclose(got.explained.iloc[0], values[::-1][:3] / values.sum())
    assert got.identity_error.max() < 1e-9


def test_equal_vectors_and_empty_tables(spark):
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], SCHEMA), "vec_id", "embedding")
    assert [(r.vec_id, r.deviation, r.whitened) for r in same.orderBy("vec_id").collect()] == [(1, 0, []), (2, 0, [])]
    assert whiten(spark.createDataFrame([], SCHEMA), "vec_id", "embedding").collect() == []
