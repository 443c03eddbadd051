"""Secrets of long texts, which hold more of them than are gathered at a time."""

from __future__ import annotations

import random
import re

from latentspark.llm import credentials as C
from pyspark.sql import functions as F


def test_strings_that_touch_no_other_secret(spark):
    draw = random.Random(3)

    def word(letters: str, least: int) -> str:
        return "".join(draw.choices(letters, k=draw.randint(least, 40)))

    # Made up for the test: random strings, some after a keyword or with hexadecimal parts.
    kinds = [lambda: word("GHIJKxyz+/", 12), lambda: word("0123456789abcdef", 10),
             lambda: word("XYZ-", 3) + word("0123456789abcdef", 16) + word("XYZ-", 3),
             lambda: "token=" + word("GHIJKxyz", 8), lambda: "é"]
    text = " ".join(draw.choice(kinds)() for _ in range(3 * C.BLOCK))
    base = [(m.start(), 0, m.end()) for m in re.finditer(C.ASSIGNED, text)
            if len(m[2]) >= 12]
    base += [(m.start(), 2, m.end()) for m in re.finditer(C.HEXADECIMAL, text)]
    free = [(m.start(), 3, m.end(), m[0]) for m in re.finditer(C.ENCODED, text)
            if not any(a < m.end() and m.start() < b for a, _, b in base)]
    rows = spark.createDataFrame([(text,), ("",), ("no secret",)], "text string")
    found = rows.select("text", C.match_spans(F.col("text"), C.ASSIGNED, 0, 2, 12).alias("assign"),
                        C.match_spans(F.col("text"), C.HEXADECIMAL, 2).alias("hex"),
                        C.match_spans(F.col("text"), C.ENCODED, 3).alias("encoded"))
    found = found.withColumn("base", F.array_sort(F.concat("assign", "hex")))
    long, *short = found.select("base", C.free_strings(
        F.col("text"), F.col("encoded"), F.col("base")).alias("free")).collect()
    assert [tuple(s) for s in long.base] == sorted(base) and len(base) > C.BLOCK
    assert [tuple(s)[:4] for s in long.free] == free and free
    assert all(r.base == [] and r.free == [] for r in short)
