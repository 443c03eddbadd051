"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from latentspark.llm import lexical_search

DOCS = "doc_id long, text string, key string, query int, score double"
QUERIES = "item_id long, text string, rank int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain_ranking(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counted = [(doc_id, terms_of(text)) for doc_id, text in docs]
    held = Counter(t for _, counts in counted for t in counts)
    n, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, counts in counted:
            m = 50 + 50 * sum(counts.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in terms_of(text) if t in counts)
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        out += [(item, rank, doc_id if known else None, -score)
                for rank, (score, known, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


def found(spark, tmp_path, docs, queries, k) -> list[tuple]:
    frame = spark.createDataFrame([(*d, "clash", 1, 0.5) for d in docs], DOCS).repartition(4)
    asked = spark.createDataFrame([(*q, 1) for q in queries], QUERIES)
    path = str(tmp_path / f"index-{len(docs)}-{len(queries)}")
    lexical_search.write_index(frame, path)
    return sorted(tuple(r) for r in lexical_search.search(frame, asked, path, k).collect())


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(["Word", "é", "x", "ß9", "漢"]) + str(int(rng.expovariate(0.02)))
                   + rng.choice([" ", "-", "\n", "_", "\x7f"]) for _ in range(n))


def test_ranking_equals_scores_of_all_documents(spark, tmp_path):
    rng = random.Random(3)
    docs = [(k, prose(rng, int(rng.lognormvariate(3.5, 1)) + 1)) for k in range(900)]
    docs += [(k, docs[7][1]) for k in range(900, 1000)]
    docs += [(1001, None), (1002, ""), (1003, " ?! "), (1004, "x1 " * 3_000), (1005, prose(rng, 30_000)),
             (1006, docs[7][1].upper()), (1007, "ÀÉ İ \u0085  x")]
    queries = [(k, prose(rng, rng.randrange(1, 40))) for k in range(20)]
    queries += [(30, docs[7][1]), (31, None), (32, "unknownterm"), (33, "x1"), (34, "x1 X1 x1"), (35, docs[9][1])]
    assert found(spark, tmp_path, docs, queries, 10) == sorted(plain_ranking(docs, queries, 10))


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    docs = [(1, "red fish"), (1, "red fish"), (2, "blue fish"), (3, "old bird")]
    queries = [(5, "red"), (5, "fish")]
    assert found(spark, tmp_path, docs, queries, 2) == sorted(plain_ranking(docs, queries, 2))
    assert found(spark, tmp_path, docs, [], 2) == []
    assert found(spark, tmp_path, [], queries, 2) == []


def test_few_documents_can_reach_a_good_score():
    """The bounds are never under the scores, and close to them."""
    rng = random.Random(8)
    texts = [prose(rng, 150).encode() for _ in range(400)]
    index = pd.concat(lexical_search._build([pd.DataFrame({"text": texts, "key": range(400)})]))
    length = int(index["length"].sum())
    block = lexical_search.QueryBlock([(1, texts[3].decode()), (2, prose(rng, 10))], 400, length)
    block.weigh(np.full(len(block.terms), 40))
    for row in index.itertuples():
        bounds = block.bounds(row)
        scores = block.scores(pd.Series(texts).iloc[np.frombuffer(row.keys, dtype=np.int64)])
        assert (bounds >= scores).all()
        assert bounds.sum() < 1.2 * scores.sum()
