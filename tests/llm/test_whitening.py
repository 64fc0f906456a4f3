"""Whitening against a dense eigenvalue decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from formsight.llm import whitening
from formsight.llm.bidiagonal import leading_directions

ROWS = "vec_id long, embedding array<float>, n string"


def test_equals_the_eigenvectors_of_the_covariance(spark, monkeypatch):
    random = np.random.default_rng(3)
    vectors = [(i, v, "clash") for i, v in enumerate((random.normal(size=(400, 7)) * [3, 2.5, 2, 1, 1, 0.5, 0] + 1).tolist())]
    odd = [(900, None, ""), (901, [1.0, None, *[0.0] * 5], ""), (902, [math.inf] * 7, ""), (903, [math.nan] * 7, ""), (904, [1.0], ""), (905, [], "")]
    # Small blocks and many tasks, so triangles are stacked more than once.
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 50)
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    got = whitening.whiten_embeddings(spark.createDataFrame([*vectors, *vectors[:150], *odd], ROWS).repartition(6)).collect()
    x = np.floor(256 * np.array([v for _, v, _ in vectors], np.float32).astype(float)).astype(int)
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 550 * 4 and {r["n"] for r in got} == {n}
    signs = {}
    for r in got:
        c, row = r["component"], x[r["vec_id"]]
        want = (row - sums / n) @ directions[:, -c] / math.sqrt(values[-c])
        sign = signs.setdefault(c, np.sign(want * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign * want, abs=1e-9)
        assert r["deviation"] == ((n * row - sums) ** 2).sum()
        assert r["explained"] == pytest.approx(values[-c] / values.sum()) and r["identity_error"] < 1e-9


def test_tables_without_spread_have_no_components(spark):
    assert whitening.whiten_embeddings(spark.createDataFrame([], ROWS)).count() == 0
    assert whitening.whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], ROWS)).count() == 0


@pytest.mark.parametrize("values", [[3, 3, 3, 2, *[1] * 20], [5, 0, 0, 0], [1], [10.0**-k for k in range(20)], [0, 0]])
def test_singular_vectors_of_repeated_tiny_and_missing_values(values):
    random = np.random.default_rng(5)
    left, right = (np.linalg.qr(random.normal(size=(len(values), len(values))))[0] for _ in range(2))
    matrix = left @ np.diag(values) @ right
    squares, vectors = leading_directions(matrix, 4)
    assert squares == pytest.approx([float(v) ** 2 for v in values[:4] if v], rel=1e-12)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(squares)), abs=1e-12)
    assert matrix.T @ matrix @ vectors.T == pytest.approx(vectors.T * squares, abs=1e-12 * max(squares, default=1))
