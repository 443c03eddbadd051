"""Vector decomposition and neighbour search against NumPy."""

from __future__ import annotations

import numpy as np

from latentspark.plans import embeddings


def vector_rows(seed=7, n=60, d=8):
    rng = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in rng.normal(size=d)], i % 3) for i in range(n)]
    rows.append((100, None, 1))                              # null vector
    rows.append((101, [1.0] * (d - 1), 1))                   # wrong length
    rows.append((102, [float("nan")] + [0.0] * (d - 1), 2))  # NaN element
    rows.append((103, [0.0] * d, None))                      # all zeros, null label
    rows.append((104, [2.0 * x for x in rows[5][1]], 0))     # a scaled copy of row 5
    rows.append((105, list(rows[7][1]), 1))                  # an exact copy of row 7
    return rows


def matrix(rows, d=8):
    # The table stores single-precision floats.
    kept = [(k, np.array(v, dtype=np.float32).astype(float)) for k, v, _ in rows
            if v is not None and len(v) == d and not np.isnan(v).any()]
    return [k for k, _ in kept], np.vstack([v for _, v in kept])


def test_svd_and_concepts(spark, table_dir):
    rows = vector_rows()
    table_dir("embeddings", rows)
    keys, m = matrix(rows)
    sv = embeddings.embedding_svd(spark, table_dir.folder).orderBy("concept").collect()
    want = np.linalg.svd(m, compute_uv=False)
    assert len(sv) == 8
    assert np.allclose([r.sigma for r in sv], want[:8], rtol=1e-8)
    v = np.array([r.v for r in sv]).T
    assert np.allclose(v.T @ v, np.eye(8), atol=1e-8)
    for col in v.T:
        assert col[np.argmax(np.abs(col))] > 0
    assert np.isclose(sum(r.sigma ** 2 for r in sv), (m ** 2).sum())

    conc = {r.vec_id: r for r in embeddings.embedding_concepts(spark, table_dir.folder).collect()}
    assert sorted(conc) == sorted(keys)
    us = np.array([conc[k].us for k in keys])
    assert np.allclose(us, m @ v, atol=1e-9)
    u = np.array([conc[k].u for k in keys])
    assert np.allclose(u.T @ u, np.eye(8), atol=1e-8)
    assert np.allclose(conc[103].us, 0.0) and conc[103].label is None
    assert np.allclose(conc[105].u, conc[7].u)


def test_neighbors_match_brute_force(spark, table_dir):
    rows = vector_rows()
    table_dir("embeddings", rows)
    keys, m = matrix(rows)
    norms = np.linalg.norm(m, axis=1)
    live = norms > 0
    keys = np.array(keys)[live]
    m = m[live] / norms[live][:, None]
    scores = m @ m.T
    got = {}
    for r in embeddings.embedding_neighbors(spark, table_dir.folder).collect():
        got.setdefault(r.vec_id, []).append((r.rank, r.neighbor_id, r.score))
    assert set(got) == set(keys.tolist())
    for i, k in enumerate(keys):
        order = sorted(range(len(keys)), key=lambda j: (-round(scores[i, j], 9), keys[j]))[:10]
        ranked = sorted(got[k])
        assert [n for _, n, _ in ranked] == [int(keys[j]) for j in order]
        assert [rk for rk, _, _ in ranked] == list(range(1, 11))
        assert np.allclose([s for _, _, s in ranked], [scores[i, j] for j in order], atol=1e-9)
    # a positive rescaling changes nothing: 104 is 2 x row 5
    assert [n for _, n, _ in sorted(got[104])][:2] == [5, 104]
