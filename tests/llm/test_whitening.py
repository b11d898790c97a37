"""Whitening agrees with a dense eigendecomposition, and the eigensolver also works where its search space must restart."""

from __future__ import annotations

import numpy as np
import pytest

from quaystone.llm.whitening import leading_eigenpairs, minres, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, whitened string"


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((12, 12)))[0]
    matrix = turn * np.append(np.arange(1, 9), -np.arange(1, 5)) @ turn.T
    right = rng.standard_normal((12, 3))
    assert np.allclose(matrix @ minres(lambda x: matrix @ x, right, 12), right)


@pytest.mark.parametrize("size", [3, 64, 500])
def test_leading_eigenpairs_reach_double_precision(size):
    rng = np.random.default_rng(size)
    rows = rng.standard_normal((3 * size, size)) * np.linspace(1, 3, size)
    matrix = rows.T @ rows / len(rows)
    values, vectors = leading_eigenpairs(lambda x: matrix @ x, size, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * values[0]


def test_whitened_rows_equal_a_dense_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(0.2, 2, 20)).astype(np.float32)
    vectors[200:] = vectors[0]  # one vector in a third of all rows
    odd = [(900, None), (901, []), (902, [None] + [1.0] * 19), (903, [float("nan")] * 20), (904, [float("inf")] * 20),
           (905, [1.0] * 7), (None, vectors[5].tolist()), (6, vectors[6].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = whiten(spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA), components=5).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    assert len(found) == 5 * 302 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    assert found["vec_id"].isna().sum() == 5 and (found["vec_id"] == 6).sum() == 10
    table = found[found["vec_id"].notna() & (found["vec_id"] != 6)].pivot(index="vec_id", columns="component", values="whitened")
    expected = ((x - sums / n) @ axes / np.sqrt(values))[table.index.astype(int)]
    signs = np.sign((table.to_numpy() * expected).sum(axis=0))
    assert np.allclose(table.to_numpy() * signs, expected, atol=1e-8)
    deviation = found[found["component"] == 1].set_index("vec_id")["deviation"]
    assert all(deviation[i] == ((n * x[i] - sums) ** 2).sum() for i in range(6))
    shares = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values / np.trace(np.cov(fit.T, bias=True)))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whiten(spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)).count() == 0


def test_directions_without_variance_have_no_component(spark):
    rows = [(i, [i * 1.0, 5.0, -i * 1.0], 1, "x") for i in range(10)]
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 10
