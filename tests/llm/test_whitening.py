"""Whitening against NumPy's own eigenvectors, on vectors made up for the tests."""

import numpy as np
import pytest

from dugout.llm import whitening


@pytest.mark.parametrize("kind", ["falling", "close", "few", "equal"])
@pytest.mark.parametrize("size", [1, 3, 20, 150])
def test_components_are_exact(kind, size):
    draw = np.random.default_rng(size)
    turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
    values = {"falling": 0.9 ** np.arange(size), "close": 1 + 0.01 * draw.random(size), "few": np.where(np.arange(size) < 3, 1.0, 0),
              "equal": np.where(np.arange(size) < 5, 2.0, 1)}[kind]
    matrix, wanted = (turn * values) @ turn.T, min(8, size)
    found, vectors = whitening.leading_components(lambda x: matrix @ x, size, wanted)
    assert np.abs(found - np.sort(values)[::-1][:wanted]).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-13


def test_minres_solves_indefinite_systems():
    draw = np.random.default_rng(2)
    turn = np.linalg.qr(draw.standard_normal((12, 12)))[0]
    matrix, wanted = (turn * np.arange(-5.5, 6)) @ turn.T, draw.standard_normal((12, 3))
    assert np.allclose(whitening.minres(lambda x: matrix @ x, wanted, 12), np.linalg.solve(matrix, wanted), atol=1e-9)


def test_whitened_vectors_match_numpy(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((400, 6)) * [5, 4, 3, 2, 1, 0.5] + 7).tolist()
    vectors[1] = vectors[0]
    bad = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(-1, v, "x") for v in bad] + [(None, vectors[2], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(4)
    model = whitening.fit_whitening(table, components=3)
    grid = np.floor(1024 * np.array([*vectors, vectors[2]])).astype(np.int64) + 100_000
    n, sums = len(grid), grid.sum(0)
    own = (grid * n - sums) / n
    values, turn = np.linalg.eigh(own.T @ own / n)
    expected = own @ turn[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = whitening.whiten(table, model).collect()
    assert len(found) == n == model.n and model.identity_error < 1e-12
    place = {r.vec_id: r for r in found}
    got = np.array([place[i].whitened for i in range(400)])
    assert np.allclose(got * np.sign((got * expected[:400]).sum(0)), expected[:400], atol=1e-10)
    assert [place[i].deviation for i in range(400)] == ((grid * n - sums) ** 2).sum(1)[:400].tolist()
    assert model.trace == pytest.approx(values.sum())


def test_vectors_without_variance_and_empty_tables(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    rows = whitening.whiten(table, whitening.fit_whitening(table)).collect()
    assert [tuple(r)[1:] for r in rows] == [([None, None], 0)] * 3
    assert whitening.fit_whitening(table.limit(0)) is None
    assert whitening.whiten(table.limit(0), None).count() == 0
