"""Cluster-index search: exact scores, no repeats, and high recall."""

from __future__ import annotations

import numpy as np

from latentspark.operators.approximate import ivf_top_k


def test_cluster_search_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    items = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(points)],
                                  "id long, v array<double>")
    queries = spark.createDataFrame([(q, [float(x) for x in points[q * 97]]) for q in range(20)],
                                    "qid long, q array<double>")
    got = {}
    for r in ivf_top_k(queries, "qid", "q", items, "id", "v", 10).collect():
        got.setdefault(r.qid, []).append((r.rank, r.id, r.score))
    recalls = []
    for q in range(20):
        scores = points @ points[q * 97]
        exact = set(np.argsort(-scores, kind="stable")[:10].tolist())
        ranked = sorted(got[q])
        ids = [i for _, i, _ in ranked]
        assert len(ids) == len(set(ids)) == 10
        assert np.allclose([s for _, _, s in ranked], scores[ids], atol=1e-12)
        recalls.append(len(exact & set(ids)) / 10)
    assert np.mean(recalls) >= 0.9
