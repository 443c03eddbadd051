"""Near-duplicate classes against the weighted Jaccard similarity of all pairs."""

from __future__ import annotations

import random

import numpy as np

from latentspark.llm import near_duplicates as nd

DOCS = "doc_id long, text string, kept string, shingles int"


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("abcdefgh") + str(rng.randrange(3_000)) for _ in range(n)]


def edited(rng: random.Random, words: list[str], edits: int, kinds: int) -> str:
    """Some words replaced; few ``kinds`` make copies share their changes."""
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(kinds)}"
    return " ".join(words)


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS).repartition(4)


def test_classes_equal_all_pairs_at_the_threshold(spark):
    rng, texts = random.Random(5), []
    for group in range(12):
        base = prose(rng, rng.choice([30, 90, 250]))
        texts += [edited(rng, base, rng.randrange(1 + len(base) // 15), 2 + 40 * (group % 2)) for _ in range(40)]
    texts += [" ".join(prose(rng, 60)) for _ in range(100)]
    docs = table(spark, list(enumerate(texts)))
    found = {r.doc_id: r.class_id for r in nd.duplicate_classes(docs).collect()}

    weights = nd.shingle_weights(nd.fingerprints(docs))
    sets = [nd.shingle_set(t) for t in texts]

    def weigh(s):
        return float(weights[s >> np.uint32(32 - nd.COUNTER_BITS)].sum(dtype=np.float64))

    class_of, links = list(range(len(texts))), []
    for a in range(len(texts)):
        for b in range(a):
            shared = weigh(np.intersect1d(sets[a], sets[b]))
            if shared / (weigh(sets[a]) + weigh(sets[b]) - shared) >= nd.SIMILARITY:
                links.append((a, b))
                low, high = sorted((class_of[a], class_of[b]))
                class_of = [low if c == high else c for c in class_of]
    assert len(links) > 500
    assert np.mean([found[a] == found[b] for a, b in links]) > 0.99
    for doc_id, class_id in found.items():  # nothing is joined that no link joins
        assert class_of[doc_id] == class_of[class_id]


def test_one_row_stays_whatever_the_ids(spark):
    rng = random.Random(1)
    base = prose(rng, 200)
    copies = [edited(rng, base, 1, 10_000) for _ in range(3)]
    for ids in [(1, 2, 2), (2, 2, 2), (None, None, None), (None, None, 3)]:
        docs = table(spark, [*zip(ids, copies), (9, " ".join(prose(rng, 80)))])
        kept = nd.drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([max((i for i in ids if i), default=None)
                                                                             if None in ids else min(ids), 9], key=str)
    again = table(spark, [(4, copies[0])] * 5 + [(5, None), (6, ""), (5, None)])
    assert sorted(r.doc_id for r in nd.drop_near_duplicates(again).collect()) == [4, 5]


def test_bitmaps_never_rule_out_a_similar_pair(spark):
    rng = random.Random(3)
    base = prose(rng, 400)
    texts = [edited(rng, base, 2 * k, 50) for k in range(12)]
    sets = [nd.shingle_set(t) for t in texts]
    frame = spark.createDataFrame([(k, bytearray(s.tobytes())) for k, s in enumerate(sets)], "node long, shingles binary")
    bits = {r.node: r.bits for r in nd.bitmaps(frame).collect()}
    for a in range(12):
        for b in range(12):
            alone = sum(((x & ~y) & (2 ** 64 - 1)).bit_count() for x, y in zip(bits[a], bits[b]))
            assert alone <= len(np.setdiff1d(sets[a], sets[b]))
