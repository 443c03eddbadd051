"""The block SVD against NumPy on small sparse matrices."""

from __future__ import annotations

import numpy as np
import pytest

from latentspark.operators import sparse_svd


def packed(spark, a: np.ndarray, tasks: int):
    frames = []
    for part in np.array_split(a, tasks):
        row, column = np.nonzero(part)
        frames += list(sparse_svd.pack_entries(row, column, part[row, column]).itertuples(index=False, name=None))
    return spark.createDataFrame(frames, sparse_svd.ROWS).repartition(tasks)


@pytest.mark.parametrize("shape, k, tasks", [((300, 120), 20, 3), ((60, 200), 90, 40), ((9, 5), 9, 2)])
def test_values_and_vectors(spark, shape, k, tasks):
    rng = np.random.default_rng(2)
    a = rng.standard_normal(shape) * (rng.random(shape) < 0.2)
    a[3:6] = a[2]  # repeated rows lower the rank
    found = sparse_svd.truncated_svd(packed(spark, a, tasks), k, *shape)
    values, vectors = np.linalg.svd(a)[1:]
    values = values[values > 1e-6 * values[0]][:k]
    assert np.allclose(found.sigma, values, rtol=1e-9)
    assert np.allclose(found.v.T @ found.v, np.eye(len(values)), atol=1e-9)
    assert np.allclose(np.abs(found.v[:, 0]), np.abs(vectors[0]), atol=1e-8)


def test_a_matrix_without_entries(spark):
    found = sparse_svd.truncated_svd(packed(spark, np.zeros((4, 3)), 2), 2, 4, 3)
    assert found.rank == 0 and found.v.shape == (3, 0)


def test_one_sum_reaches_the_driver_however_many_tasks(spark, monkeypatch):
    a = np.random.default_rng(3).standard_normal((80, 50))
    rows, x, sent = packed(spark, a, 12), np.eye(50)[:, :7], []
    collect = type(rows).collect

    def counted(frame):
        found = collect(frame)
        sent.extend(len(r["total"]) for r in found)
        return found

    monkeypatch.setattr(type(rows), "collect", counted)
    assert np.allclose(sparse_svd.gram_product(rows, x), a.T @ (a @ x))
    assert sum(sent) == x.nbytes
