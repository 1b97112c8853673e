"""Whitened embeddings against plain linear algebra on small vectors made up for these tests."""

import math

import numpy as np
import pytest

from tradewise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, label int"


@pytest.mark.parametrize("values", [[3, 2, 1], [5, 1, 1, 1], [7, 7, 7], [9, 4, 4, 1e-9, 0], [2]])
def test_eigenvectors_of_a_known_matrix(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    matrix = turn * np.array(values, float) @ turn.T
    found = whitening.eigenvectors((matrix + matrix.T) / 2, 3)
    assert np.allclose(found.T @ found, np.eye(found.shape[1]))
    assert np.allclose(found.T @ matrix @ found, np.diag(values[:3]), atol=1e-12 * max(values) * 10)


def test_whitened_rows_match_plain_linear_algebra(spark):
    make = np.random.default_rng(5)
    vectors = [[float(v) for v in row] for row in make.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0] + 1000]
    vectors += [vectors[0]] * 50
    odd = [None, [math.nan] + [1.0] * 5, [math.inf] + [1.0] * 5, [None] + [1.0] * 5]
    table = spark.createDataFrame([(i, v, "own", 1) for i, v in enumerate(vectors + odd)], SCHEMA).repartition(4)
    got = {}
    for row in whitening.whitened_vectors(table).collect():
        got.setdefault(row.vec_id, {})[row.component] = row
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    y = fit - total / n
    values, basis = np.linalg.eigh(y.T @ y / n)
    values, basis = values[::-1][:4], basis[:, ::-1][:, :4]
    want = (x - total / n) @ basis / np.sqrt(values)
    assert sorted(got) == list(range(len(vectors))) and all(sorted(r) == [1, 2, 3, 4] for r in got.values())
    white = np.array([[got[i][k].whitened for k in range(1, 5)] for i in range(len(vectors))])
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-9)
    for i, row in enumerate(x.tolist()):
        assert got[i][1].n == n
        assert got[i][1].deviation == sum((n * v - int(s)) ** 2 for v, s in zip(row, total))
    assert got[0][1].identity_error < 1e-9
    assert math.isclose(got[0][2].explained, values[1] / np.trace(y.T @ y / n), rel_tol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None, "", 1)], [(1, [1.0, 2.0], "", 1), (2, [1.0, 2.0], "", 1)]])
def test_without_variance_there_are_no_components(spark, rows):
    assert whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0
