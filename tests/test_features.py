"""Hashed features against a plain-Python MurmurHash3 and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from latentspark.plans import features


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain-Python MurmurHash3 x86 32-bit, returned as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed & mask
    full = len(data) // 4 * 4
    for i in range(0, full, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[full:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket_of(token: str, buckets: int = 2000) -> int:
    return murmur3_32(token.encode("utf-8")) % buckets


def tokens_python(text):
    if text is None:
        return []
    body = text.replace("\n", " ").lower().rstrip(" \t\n\x0b\f\r")
    if body == "":
        return []
    import re
    return re.split(r"[ \t\n\x0b\f\r]", body)


CORPUS = [
    ("/c/a.txt", "The cat  sat\non the mat.\n", 25, None),
    ("/c/b.txt", "", 0, None),
    ("/c/c.txt", "Ünïcode wörds ß and émoji 🙂 the\tcat", 40, None),
    ("/c/d.txt", "  leading blanks and CAT cat Cat", 31, None),
    ("/c/e.txt", "\n\n", 2, None),
]


def counts_python(docs):
    out = {}
    for key, text in docs:
        for tok in tokens_python(text):
            b = bucket_of(tok)
            out[(key, b)] = out.get((key, b), 0.0) + 1.0
    return out


def test_murmur_published_values():
    # Published test vectors of MurmurHash3 x86 32 (seed 0), as signed ints.
    assert murmur3_32(b"", 0) == 0
    assert murmur3_32(b"hello", 0) == 613153351
    assert murmur3_32(b"The quick brown fox jumps over the lazy dog", 0) == 776992547


def test_bucket_counts_match_hash(spark, table_dir):
    table_dir("corpus_files", CORPUS)
    got = {(r.file_path, r.bucket): r["count"]
           for r in features.hashed_term_counts(spark, table_dir.folder).collect()}
    assert got == counts_python([(p, c) for p, c, _, _ in CORPUS])
    assert not any(p == "/c/b.txt" for p, _ in got)


def test_tfidf_formula(spark, table_dir):
    table_dir("corpus_files", CORPUS)
    counts = counts_python([(p, c) for p, c, _, _ in CORPUS])
    n = len(CORPUS)
    df = {}
    for (_, b) in counts:
        df[b] = df.get(b, 0) + 1
    rows = features.hashed_tfidf(spark, table_dir.folder).collect()
    assert len(rows) == len(counts)
    for r in rows:
        idf = math.log((n + 1) / (df[r.bucket] + 1))
        assert r["count"] == counts[(r.file_path, r.bucket)]
        assert r.idf == pytest.approx(idf, abs=1e-12)
        assert r.tfidf == pytest.approx(r["count"] * idf, abs=1e-12)
        assert r.idf > 0


def test_shared_documents_rows_follow_text(spark, table_dir):
    docs = [(1, "Alpha beta\nBETA", "en", "s", 15), (2, "alpha BETA beta", "en", "s", 15),
            (3, None, "en", "s", 0), (4, "", "de", "s", 0), (5, "gamma", "fr", "s", 5)]
    table_dir("documents", docs)
    rows = features.shared_documents_hashed_tfidf(spark, table_dir.folder).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, set()).add((r.bucket, r["count"], round(r.tfidf, 12)))
    assert by_doc[1] == by_doc[2]
    assert 3 not in by_doc and 4 not in by_doc
    counts = counts_python([(d[0], d[1]) for d in docs])
    assert {(k, b) for k, bs in by_doc.items() for b, _, _ in bs} == set(counts)


def test_svd_matches_numpy(spark, small_dir):
    got = [r.sigma for r in features.hashed_tfidf_svd(spark, small_dir).orderBy("concept").collect()]
    tfidf = features.hashed_tfidf(spark, small_dir).toPandas()
    paths = {p: i for i, p in enumerate(sorted(tfidf.file_path.unique()))}
    m = np.zeros((len(paths), 2000))
    for p, b, w in zip(tfidf.file_path, tfidf.bucket, tfidf.tfidf):
        m[paths[p], b] = w
    want = np.linalg.svd(m, compute_uv=False)[:5]
    want = want[want >= 1e-6 * want[0]]
    assert np.allclose(got, want, rtol=1e-6)
