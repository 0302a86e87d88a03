"""Embedding whitening against numpy's own eigenvectors."""

import numpy as np
import pytest

from lakeshore.llm import eigen, whitening


def brute_force(rows, components=4):
    x = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return {i: (n, int(((n * v - total) ** 2).sum()), (v - total / n) @ axes / np.sqrt(values)) for i, v in x.items()}, \
        values / np.trace(np.cov(fit.T, bias=True))


def test_whitened_vectors_equal_brute_force(spark):
    random = np.random.default_rng(5)
    good = [(i, (random.standard_normal(7) * np.arange(1, 8)).tolist()) for i in range(300)]
    good += [(300 + i, good[i][1]) for i in range(100)]
    odd = [(900, None), (901, [1.0] * 6 + [None]), (902, [1.0] * 6 + [float("nan")]), (903, [float("-inf")] + [1.0] * 6),
           (904, []), (905, [1.0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in good + odd], "vec_id long, embedding array<double>, n long, x long")
    found = whitening.whiten(table.repartition(5)).toPandas()
    expected, shares = brute_force(good)
    assert len(found) == 4 * len(good) and found.identity_error.max() < 1e-9
    assert found.groupby("component").explained.first().to_numpy() == pytest.approx(shares)
    signs = np.sign(found[found.vec_id == 0].sort_values("component").whitened.to_numpy() * expected[0][2])
    for vec_id, own in found.sort_values("component").groupby("vec_id"):
        n, deviation, whitened = expected[vec_id]
        assert set(own.n) == {n} and set(own.deviation) == {deviation}
        assert own.whitened.to_numpy() * signs == pytest.approx(whitened, abs=1e-9)


def test_few_and_huge_vectors(spark):
    build = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whitening.whiten(build([])).count() == 0
    assert whitening.whiten(build([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    # Two distinct vectors vary along one line only; the repeated row returns twice.
    found = whitening.whiten(build([(1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [2.0, 0.0])])).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, abs(r.whitened)) for r in found) == [
        (1, 1, 2, 512 ** 2, 1.0), (1, 1, 2, 512 ** 2, 1.0), (2, 1, 2, 512 ** 2, 1.0)]
    huge = whitening.whiten(build([(1, [1e12]), (2, [-1e12])])).collect()
    assert [(r.deviation, pytest.approx(abs(r.whitened))) for r in huge] == [(None, 1.0)] * 2


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5.0, 5.0, 1.0]), np.ones((6, 6)), np.eye(3), np.zeros((2, 2)), np.array([[4.0]]),
    np.diag([1.0, 1 + 1e-9, 2, 0]) + 1e-12, np.kron(np.eye(3), [[2.0, 1.0], [1.0, 2.0]])])
def test_eigenpairs_with_repeated_eigenvalues(matrix):
    values, vectors = eigen.leading_eigenpairs(matrix, 4)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], abs=1e-12)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(vectors)), abs=1e-10)
    assert matrix @ vectors.T == pytest.approx(vectors.T * values, abs=1e-10)
