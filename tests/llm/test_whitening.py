"""Eigenvectors from rank-one updates against a plain decomposition, on made-up vectors."""

import numpy as np

from permsearch.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def test_updates_follow_a_growing_matrix():
    rng = np.random.default_rng(1)
    values, vectors, true = np.zeros(9), np.eye(9), np.zeros((9, 9))
    changes = [*np.eye(9)[:4], *np.eye(9)[:4], np.zeros(9), *rng.normal(size=(30, 9)), *1e-9 * rng.normal(size=(3, 9)), *1e6 * rng.normal(size=(2, 9))]
    for change in changes:
        values, vectors = whitening.updated(values, vectors, change)
        true += np.outer(change, change)
        assert np.allclose((vectors * values) @ vectors.T, true, atol=1e-12 * max(1, np.abs(true).max()))
        assert np.allclose(vectors.T @ vectors, np.eye(9), atol=1e-12)


def test_whitened_vectors_equal_a_plain_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TOGETHER", 2)
    rng = np.random.default_rng(2)
    v = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    v[500:] = v[0]  # many equal ones count once
    rows = [(k, x.tolist(), 5, "x") for k, x in enumerate(v)]
    rows += [(900, None, 5, "x"), (901, [float("nan")] * 6, 5, "x"), (902, [1.0, None] * 3, 5, "x"), (903, [], 5, "x"), (904, [1.0], 5, "x"), (905, v[1].tolist(), 5, "x")]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), 4).collect()
    x = np.floor(v.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    seen = (x - fit.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 701 * 4 and {r.n for r in got} == {len(fit)} and got[0].identity_error < 1e-9
    by = {(r.vec_id, r.component): r for r in got}
    for component in range(1, 5):
        own = np.array([by[k, component].whitened for k in range(700)])
        other = seen[:, component - 1]
        assert np.allclose(own * np.sign(own @ other), other, atol=1e-8)
        assert abs(by[0, component].explained - values[-component] / values.sum()) < 1e-12
    for k in (0, 5, 650):
        assert by[k, 1].deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[k], fit.sum(axis=0)))


def test_too_few_vectors_have_no_directions(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.0], 1, "")], SCHEMA)).count() == 0
    assert {r.component for r in whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (2, [3.0, 2.0], 1, "")], SCHEMA)).collect()} == {1}
