"""The Merkle manifest against a plain tree over the same rows."""

from __future__ import annotations

from hashlib import sha256

import pytest

from latentspark.llm import manifest

ROWS = "doc_id long, lang string, leaf string, claimed string, root string, total int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_proofs(rows: list[tuple]) -> list[tuple]:
    """Rows as verify_rows returns them, from whole levels held in memory."""
    groups = {}
    for doc_id, lang, leaf, claimed in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf, claimed))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in order:
        levels = [[r[2] for r in sorted(groups[lang])]]
        while len(levels[-1]) > 1:
            levels.append([digest(*levels[-1][k:k + 8]) for k in range(0, len(levels[-1]), 8)])
        trees.append(levels)
    tops = [levels[-1][0] for levels in trees]
    out = []
    for at, (lang, levels) in enumerate(zip(order, trees)):
        for node, (known, doc_id, leaf, claimed) in enumerate(sorted(groups[lang])):
            siblings, own = [], claimed
            for level in levels[:-1]:
                run, at_run = level[node - node % 8:node - node % 8 + 8], node % 8
                siblings += run[:at_run] + run[at_run + 1:]
                own = digest(*run[:at_run], own, *run[at_run + 1:])
                node //= 8
            siblings += tops[:at] + tops[at + 1:]
            own = digest(*tops[:at], own, *tops[at + 1:])
            out.append((doc_id if known else None, leaf, tops[at], digest(*tops), digest(*siblings),
                        own, own == digest(*tops)))
    return out


def found(spark, rows: list[tuple]) -> list[tuple]:
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], ROWS).repartition(5)
    return [tuple(r) for r in manifest.verify_rows(frame).collect()]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "": 3, "é": 8},
                                   {"de": 4_200, "en": 65, "z": 2}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(k, lang, digest(str(k), str(lang)), digest(str(k - k % 3), str(lang)))
            for lang, n in sizes.items() for k in range(n)]
    assert sorted(found(spark, rows)) == sorted(plain_proofs(rows))


def test_missing_and_repeated_ids(spark):
    rows = [(None, "en", digest("a"), digest("a")), (None, "en", digest("b"), digest("c")),
            (7, None, digest("d"), digest("d")), (7, None, digest("d"), digest("d")),
            (7, None, digest("e"), digest("d"))]
    assert sorted(found(spark, rows), key=str) == sorted(plain_proofs(rows), key=str)
    assert found(spark, []) == []


def test_row_hash_tells_missing_from_empty(spark):
    frame = spark.createDataFrame([("é", None), ("", "-"), ("1:a", "x" * 100_000)], "a string, b string")
    hashes = [r[0] for r in frame.select(manifest.row_hash("a", "b")).collect()]
    assert hashes == [digest("2:é", "-"), digest("0:", "1:-"), digest("3:1:a", "100000:" + "x" * 100_000)]
