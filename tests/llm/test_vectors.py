"""Whitened vectors against a plain computation in Python's integers."""

from __future__ import annotations

import math
import random

import numpy as np

from claimrecon.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n int"


def _usable(vector) -> bool:
    return vector is not None and all(e is not None and math.isfinite(e) for e in vector)


def _by_hand(rows):
    """Distinct whole-number vectors, their count, sums and exact centred products."""
    whole = {i: [math.floor(64 * e) + 1_000_000 for e in v] for i, v in rows if _usable(v)}
    distinct = sorted({tuple(x) for x in whole.values()})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = [
        [n * sum(x[a] * x[b] for x in distinct) - sums[a] * sums[b] for b in range(len(sums))] for a in range(len(sums))
    ]
    return whole, n, sums, centred


def test_whitened_vectors_match_exact_arithmetic(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.1 * (d + 1)) for d in range(20)]) for i in range(300)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(50)]
    rows += [(2000, None), (2001, [None] + [0.5] * 19), (2002, [math.nan] * 20), (2003, [math.inf] * 20), (None, [0.25] * 20)]
    frame = spark.createDataFrame([(i, v, 7) for i, v in rows], VECTORS).repartition(5)
    rows = [(r.vec_id, r.embedding) for r in frame.collect()]
    whole, n, sums, centred = _by_hand(rows)
    vectors = whitening.usable(frame)
    model = whitening.fit(vectors)
    got = whitening.whiten(vectors, model).collect()
    assert len(got) == 16 * 351
    covariance = np.array([[c / n**2 for c in row] for row in centred])
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert model.n == n == 301
    by_row: dict = {}
    for r in got:
        by_row.setdefault(r.vec_id, {})[r.component] = r
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * x - s) ** 2 for x, s in zip(whole[r.vec_id], sums))
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
    keys = {tuple(x): i for i, x in whole.items()}
    fitted = np.array([[by_row[i][c].whitened for c in range(1, 17)] for i in keys.values()])
    assert np.abs(np.cov(fitted.T, bias=True) - np.eye(16)).max() < 1e-9
    assert np.abs(fitted.mean(axis=0)).max() < 1e-9


def test_product_sums_hold_far_apart_numbers():
    rng = np.random.default_rng(3)
    rows = rng.integers(-5, 5, (200, 4))
    rows[7, 2], rows[9, 0] = 2**50, -(2**50)
    exact = rows.astype(object)
    assert (whitening.cross_products(rows) == exact.T @ exact).all()


def test_components_without_variance_are_null(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [3.0, 2.0], 0), (3, [3.0], 0), (4, [1e12, 0.0], 0)], VECTORS)
    few = frame.where("vec_id < 3")
    rows = {(r.vec_id, r.component): r for r in whitening.whiten(few, whitening.fit(few)).collect()}
    assert abs(rows[1, 1].whitened) == 1 and rows[1, 1].explained == 1
    assert rows[1, 2].whitened is None and rows[1, 2].explained == 0
    alone = frame.where("vec_id = 1")
    assert all(r.whitened is None and r.deviation == 0 for r in whitening.whiten(alone, whitening.fit(alone)).collect())
    assert whitening.whiten(frame, whitening.fit(frame)).where("vec_id = 3").count() == 2
    assert whitening.fit(frame.where("false")) is None
