"""Whitening against numpy in one piece, and eigenvectors of hard matrices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries, whitening


def _plain(vectors):
    x = [[int(np.floor(1024 * float(c))) + 100000 for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = np.array(x, float) - np.array(sums) / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    far = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    return far, centred, values[::-1], basis[:, ::-1]


def test_components_equal_numpy(spark, folder):
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    usable = {i: v for i, v in stored.items()
              if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    far, centred, values, basis = _plain(usable.values())
    rows = queries.whitened_embeddings(spark, folder).collect()
    assert len(rows) == 8 * len(usable) and {r.n for r in rows} == {len(usable)}
    found = {(r.vec_id, r.component): r for r in rows}
    for k in range(8):
        got = np.array([found[i, k + 1].whitened for i in usable])
        want = centred @ basis[:, k] / np.sqrt(values[k])
        assert np.allclose(got * np.sign(got @ want), want, rtol=0, atol=1e-7)
        assert found[next(iter(usable)), k + 1].explained == pytest.approx(values[k] / values.sum())
    assert [found[i, 1].deviation for i in usable] == far
    assert rows[0].identity_error < 1e-9


@pytest.mark.parametrize("values", [
    [5, 4, 3, 1], [5, 5, 5, 1], [1, 1 + 1e-9, 1 + 3e-9, 2], [1e6, 1, 1 - 1e-12, 1e-3], [0, 0, 0, 0],
    [3, 3, 2, 2, 2 + 1e-8, 1, 1, 1e-9], [7]])
def test_eigenvectors_have_double_precision(values):
    rnd = np.random.default_rng(3)
    turn = np.linalg.qr(rnd.normal(size=(len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    size = max(values) or 1
    assert np.abs(found - sorted(values, reverse=True)).max() <= 4e-15 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 2e-15
    assert np.abs(matrix @ vectors - vectors * found).max() <= 4e-15 * size


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 2.0, 0.0], [2.0, 1.0, 0.0], [0.5, 0.25, 0.0], [0.5, 0.25, 0.0]]
    bad = [None, [], [1.0, None, 2.0], [nan, 1.0, 1.0], [inf, 1.0, 1.0], [1.0, 2.0], [1e30, 0.0, 0.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(good + bad)],
                                 "vec_id long, embedding array<double>, whitened string")
    model = whitening.fit(rows)
    assert model.count == 4 and model.vectors.shape == (3, 2)   # the third entry never varies
    found = whitening.whitened(rows, model)
    assert {r.vec_id for r in found.collect()} == {0, 1, 2, 3}
    assert found.columns == ["vec_id", "embedding", "whitened", "deviation"]
    assert whitening.identity_error(found, 2) < 1e-12
    assert whitening.fit(rows.where("vec_id > 3 AND vec_id <> 9 AND vec_id < 10")) is None
    same = whitening.fit(rows.where("vec_id IN (2, 3)"))   # equal vectors have no component
    assert same.vectors.shape == (3, 0)
    assert whitening.whitened(rows, same).agg(F.max(F.size("whitened"))).first()[0] == 0
