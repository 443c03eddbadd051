"""Lemmas derived from a collection, and an index of a plain folder."""

from __future__ import annotations

from latentspark.plans import plain_folder

TEXT = """She hoped and was hoping while rabbits were hopping; they hop. We hope the cities and the city
stopped making boxes, classes and churches. Children ran, running families carried knives. The king was
passing by, singing things in spring; his bus needed handling. Analysis of the news created trees and
agreed prices. Played games, named names, used houses."""
LEMMAS = {"hoped": "hope", "hoping": "hope", "hopping": "hop", "cities": "city", "stopped": "stop",
          "making": "make", "boxes": "box", "classes": "class", "churches": "church", "children": "child",
          "ran": "run", "running": "run", "families": "family", "carried": "carry", "knives": "knife",
          "passing": "pass", "singing": "sing", "things": "thing", "needed": "need", "handling": "handle",
          "created": "create", "trees": "tree", "prices": "price", "played": "play", "games": "game",
          "named": "name", "names": "name", "used": "use", "houses": "house", "rabbits": "rabbit",
          "was": "be", "were": "be"}


def test_lemmas_come_from_endings_and_words_in_use(spark):
    corpus = spark.createDataFrame([("a", TEXT), ("b", ""), ("c", None)], "file_path string, content string")
    found = {r.form: r.lemma for r in plain_folder.english_lemmas(corpus).collect()}
    assert found == LEMMAS  # king, spring, bus, news and analysis stay
