"""Keywords of hashtags against plain counting. The posts are made up here."""

from __future__ import annotations

import math
from collections import Counter

from latentspark.plans import posts

TEXTS = {
    1: "#sun bright bright morning #Sun", 2: "#sun Rivers flow, morning", 3: "#rain river river storm#sun",
    4: "#rain", 5: "plain words without tags", 6: None, 7: "#empty the and of", 8: "#rain Storm storms morning",
}
WORDS = {1: "bright bright morning", 2: "river flow morning", 3: "river river storm", 4: "", 7: "",
         8: "storm storm morning"}
TAGS = {1: ["#sun", "#Sun"], 2: ["#sun"], 3: ["#rain", "#sun"], 4: ["#rain"], 7: ["#empty"], 8: ["#rain"]}


def test_keywords_equal_plain_counts(spark):
    rows = [(k, k, t) for k, t in TEXTS.items()] + [(99, 1, "#sun redelivered words")]
    feed = spark.createDataFrame(rows, "line_no long, post_id long, text string").repartition(3)
    lemmas = spark.createDataFrame([("rivers", "river"), ("storms", "storm")], "form string, lemma string")
    counts = {}
    for post, tags in TAGS.items():
        for tag in tags:
            counts.setdefault(tag, Counter()).update(WORDS[post].split())
    spread = Counter(t for words in counts.values() for t in words)
    expected = []
    for tag, words in counts.items():
        weighed = [(-round(tf * math.log((len(counts) + 1) / (spread[t] + 1)), 9), t, tf) for t, tf in words.items()]
        expected += [(tag, rank, t, tf, spread[t], -w) for rank, (w, t, tf) in enumerate(sorted(weighed)[:2], 1)]
    found = posts.hashtag_keywords_of(feed, lemmas, 2).collect()
    assert sorted((*r[:5], round(r.weight, 9)) for r in found) == sorted(expected)
