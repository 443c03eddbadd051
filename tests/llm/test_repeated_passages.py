"""Repeated passages against a plain search for equal windows."""

from __future__ import annotations

import random

from latentspark.llm import repeated_passages

DOCS = "doc_id long, text string, version int, start int, runs string"


def plain_cut(rows: list[tuple]) -> list[tuple]:
    """What remove_repeats returns, from a dictionary of all windows."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = (text or "").encode().split()
        cut = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                cut.update(range(k, k + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in cut).decode()
        out.append((doc_id, kept, len(words), len(cut)))
    return out


def found(spark, rows: list[tuple]) -> list[tuple]:
    frame = spark.createDataFrame([(*r, 1, 2, "clash") for r in rows], DOCS).repartition(4)
    return sorted((tuple(r) for r in repeated_passages.remove_repeats(frame).collect()), key=str)


def words(rng: random.Random, n: int, kinds: int = 500) -> list[str]:
    return [rng.choice("äßcdef") + str(rng.randrange(kinds)) for _ in range(n)]


def test_windows_that_start_earlier_are_cut(spark):
    rng = random.Random(4)
    shared = [words(rng, n) for n in (19, 20, 21, 33, 80, 400)]
    rows = []
    for doc_id in range(120):
        parts = [words(rng, rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "changed"
            parts += [passage[rng.randrange(9):], words(rng, rng.randrange(12))]
        rows.append((doc_id, rng.choice([" ", "\n", "\t \x0b"]).join(sum(parts, []))))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "a " * 5_000), (204, "a " * 60),
             (205, " ".join(words(rng, 40, 2))), (206, " ".join(words(rng, 100_000))),
             (None, rows[3][1]), (207, "a b\u0085c " * 30)]
    assert found(spark, rows) == sorted(plain_cut(rows), key=str)


def test_equal_rows_count_as_one_document(spark):
    text = " ".join(words(random.Random(1), 30))
    assert found(spark, [(1, text), (1, text), (2, text)]) == [(1, text, 30, 0), (1, text, 30, 0), (2, "", 30, 30)]
    assert found(spark, []) == []


def test_many_documents_with_one_passage(spark):
    rng = random.Random(2)
    passage = words(rng, 60)
    rows = [(k, " ".join(words(rng, 10) + passage + words(rng, 10))) for k in range(800)]
    assert found(spark, rows) == sorted(plain_cut(rows), key=str)
