"""The semantic index and its searches against NumPy on the smallest tables."""

from __future__ import annotations

import numpy as np
import pytest

from latentspark.plans import lsa
from latentspark.sources import tables


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    index = lsa.index_for(spark, small_dir)
    w = index.weights.toPandas()
    paths = sorted(r.file_path for r in tables.corpus_files(spark, small_dir)
                   .select("file_path").collect())
    row = {p: i for i, p in enumerate(paths)}
    a = np.zeros((len(paths), index.n_terms))
    for p, t, x in zip(w.file_path, w.term_id, w.tfidf):
        a[row[p], t] = x
    return index, a, paths


def _frame(index, name):
    return getattr(index, name).toPandas()


def test_singular_values_and_vectors(fitted, spark):
    index, a, _ = fitted
    sigma = index.singular_values(spark).toPandas().sort_values("concept")["sigma"].to_numpy()
    want = np.linalg.svd(a, compute_uv=False)
    want = want[want >= 1e-6 * want[0]][:90]
    assert np.allclose(sigma, want, rtol=1e-6, atol=1e-8)

    tc = _frame(index, "term_concepts").sort_values("term_id")
    v = np.array(tc["v"].tolist())
    assert np.allclose(v.T @ v, np.eye(v.shape[1]), atol=1e-8)
    for col in v.T:
        assert col[np.argmax(np.abs(col))] > 0
    vs = np.array(tc["vs"].tolist())
    assert np.allclose(vs, v * sigma[None, :])


def test_document_factors(fitted):
    index, a, paths = fitted
    tc = _frame(index, "term_concepts").sort_values("term_id")
    v = np.array(tc["v"].tolist())
    dc = _frame(index, "document_concepts").set_index("file_path").loc[paths]
    us = np.array(dc["us"].tolist())
    assert np.allclose(us, a @ v, atol=1e-9)
    norms = np.linalg.norm(us, axis=1)
    for unit, n, row in zip(dc["us_unit"], norms, us):
        if n > 1e-9 * norms.max():
            assert np.allclose(unit, row / n)
        else:
            assert unit is None


def _ranked(scores, keys, n=10):
    order = sorted(range(len(keys)), key=lambda j: (-round(scores[j], 9), keys[j]))[:n]
    return [keys[j] for j in order]


def test_documents_for_document(fitted, spark, small_dir):
    index, _, _ = fitted
    probes = tables.search_probes(spark, small_dir)
    got = {}
    for r in lsa.documents_for_document_of(index, probes).collect():
        got.setdefault(r.probe_id, []).append((r.rank, r.file_path))
    dc = _frame(index, "document_concepts")
    dc = dc[dc["us_unit"].notna()]
    keys = dc["file_path"].tolist()
    units = np.array(dc["us_unit"].tolist())
    pos = {k: i for i, k in enumerate(keys)}
    for p in probes.where("kind = 'doc'").collect():
        if p.probe not in pos:
            assert p.probe_id not in got
            continue
        want = _ranked(units @ units[pos[p.probe]], keys)
        assert [f for _, f in sorted(got[p.probe_id])] == want


def test_documents_for_query_one_term_law(fitted, spark, small_dir):
    index, _, _ = fitted
    probes = tables.search_probes(spark, small_dir)
    weights = lsa.query_term_weights_of(index, probes).toPandas()
    tc = _frame(index, "term_concepts").set_index("term_id")
    dc = _frame(index, "document_concepts")
    keys = dc["file_path"].tolist()
    us = np.array(dc["us"].tolist())
    got = {}
    for r in lsa.documents_for_query_of(index, probes).collect():
        got.setdefault(r.probe_id, []).append((r.rank, r.file_path, r.score))
    for pid, grp in weights.groupby("probe_id"):
        q = sum(w * np.array(tc.loc[t, "v"]) for t, w in zip(grp.term_id, grp.weight))
        scores = us @ q
        ranked = sorted(got[pid])
        assert [f for _, f, _ in ranked] == _ranked(scores, keys)
        assert np.allclose([s for _, _, s in ranked],
                           [scores[keys.index(f)] for _, f, _ in ranked], atol=1e-9)


def test_concept_summaries(fitted):
    index, _, _ = fitted
    tc = _frame(index, "term_concepts")
    dc = _frame(index, "document_concepts")
    terms = lsa.concept_top_terms_of(index).toPandas()
    docs = lsa.concept_top_documents_of(index).toPandas()
    for c in range(min(3, index.rank)):
        weights = [(round(v[c], 9), t) for t, v in zip(tc.term_id, tc.v)]
        want = [t for _, t in sorted(weights, key=lambda x: (-x[0], x[1]))[:4]]
        got = terms[terms.concept == c].sort_values("rank")
        assert got.term_id.tolist() == want and got["rank"].tolist() == [1, 2, 3, 4]
        dweights = [(round(u[c], 9), p) for p, u in zip(dc.file_path, dc.u)]
        dwant = [p for _, p in sorted(dweights, key=lambda x: (-x[0], x[1]))[:4]]
        assert docs[docs.concept == c].sort_values("rank").file_path.tolist() == dwant
