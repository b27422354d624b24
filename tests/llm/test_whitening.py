"""Whitened embeddings against numpy's own eigenvectors and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from basketmine.llm.bidiagonal import bidiagonalise, right_vectors, squared_singular_values
from basketmine.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int"


def matrices():
    rng = np.random.default_rng(5)
    q = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    return {
        "random": rng.normal(size=(40, 40)),
        "one value, many times": q,
        "close values": q @ np.diag([5.0] * 10 + [1 + 1e-9, 1.0] + [1e-8] * 18) @ q.T,
        "rank one": np.ones((6, 6)),
        "zero": np.zeros((5, 5)),
        "single": np.array([[-3.0]]),
        "graded": np.linalg.qr(rng.normal(size=(500, 40)) * np.logspace(0, -6, 40), "r"),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_values_and_vectors(name):
    a = matrices()[name]
    diagonal, above, basis = bidiagonalise(a)
    squares = squared_singular_values(diagonal, above)
    expected = np.linalg.svd(a, compute_uv=False) ** 2
    scale = max(expected[0], 1.0)
    assert np.allclose(squares, expected, atol=1e-13 * scale)
    top = squares[:8]
    v = basis @ right_vectors(diagonal, above, top)
    assert np.allclose(v.T @ v, np.eye(len(top)), atol=1e-12)
    assert np.allclose(a.T @ a @ v, v * top, atol=1e-13 * scale)


def check(rows, vectors, components=8):
    """``rows`` of a result for the usable ``vectors`` (id to entries)."""
    ids = list(vectors)
    x = np.floor(1024 * np.array([vectors[i] for i in ids], np.float32).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(rows) == n * min(components, x.shape[1])
    found = {(r.vec_id, r.component): r for r in rows}
    for c in range(min(components, x.shape[1])):
        own = np.array([found[i, c + 1].whitened for i in ids])
        expected = centred @ directions[:, c] / np.sqrt(values[c])
        assert min(np.abs(own - expected).max(), np.abs(own + expected).max()) < 1e-7
    for i, row in zip(ids, x.tolist(), strict=True):
        r = found[i, 1]
        assert r.n == n and r.deviation == sum((n * v - int(s)) ** 2 for v, s in zip(row, sums, strict=True))
        assert abs(r.explained - values[0] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_odd_rows_take_no_part(spark):
    rng = np.random.default_rng(1)
    good = {i: (rng.normal(size=10) * np.linspace(1, 2, 10)).tolist() for i in range(300)}
    odd = [None, [], [1.0] * 9, [float("nan")] * 10, [1.0] * 9 + [None], [float("inf")] + [0.0] * 9]
    rows = [(i, v, 7) for i, v in good.items()] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    result = whiten(spark.createDataFrame(rows, SCHEMA).repartition(70))
    check(result.collect(), good)


def test_fewer_dimensions_than_components(spark):
    rng = np.random.default_rng(2)
    good = {i: rng.normal(size=3).tolist() for i in range(50)}
    check(whiten(spark.createDataFrame([(i, v, 0) for i, v in good.items()], SCHEMA)).collect(), good)


def test_no_variance_no_rows_and_large_entries(spark):
    assert whiten(spark.createDataFrame([(1, None, 0)], SCHEMA)).count() == 0
    same = whiten(spark.createDataFrame([(1, [0.5, 0.25], 0)] * 3, SCHEMA)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in same)
    flat = whiten(spark.createDataFrame([(i, [float(i), 1.0], 0) for i in range(4)], SCHEMA)).collect()
    assert all((r.whitened is None) == (r.component == 2) for r in flat)
    large = whiten(spark.createDataFrame([(1, [3e38], 0), (2, [-3e38], 0)], SCHEMA)).collect()
    assert sorted(r.whitened for r in large) == [-1.0, 1.0] and all(r.deviation is None for r in large)
