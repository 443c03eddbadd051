"""Corpus text jobs against plain-Python versions on built files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from latentspark.functions import text as T
from latentspark.plans import corpus

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
FILES = [
    ("/c/b.txt", "Rain rain, rain\nthe  end\n"),
    ("/c/a.txt", "Rain rain, rain\nthe  end\n"),     # same content as b
    ("/c/e.txt", ""),
    ("/c/f.txt", ""),                               # two empty files
    ("/c/t.txt", "tab\tword \r\n trailing   \nlast"),
]


def rows():
    return [(p, c, len(c.encode()), T0) for p, c in FILES]


def words_python():
    out = []
    for path, content in FILES:
        if content == "":
            continue
        lines = content[:-1].split("\n") if content.endswith("\n") else content.split("\n")
        for line in lines:
            out += [(path, w) for w in line.rstrip(" \t\r\n\x0b\x0c\x1c\x1d\x1e\x1f").split(" ")]
    return out


def test_line_word_counts(spark, table_dir):
    table_dir("corpus_files", rows())
    want = {}
    for path, w in words_python():
        occ, files = want.get(w, (0, set()))
        want[w] = (occ + 1, files | {path})
    got = {r.word: (r.occurrences, r.files)
           for r in corpus.line_word_counts(spark, table_dir.folder).collect()}
    assert got == {w: (o, len(f)) for w, (o, f) in want.items()}
    assert sum(o for o, _ in got.values()) == len(words_python())


def test_duplicate_documents(spark, table_dir):
    table_dir("corpus_files", rows())
    got = {r.keep_path: (r.copies, list(r.paths))
           for r in corpus.duplicate_documents(spark, table_dir.folder).collect()}
    assert got == {"/c/a.txt": (2, ["/c/a.txt", "/c/b.txt"]),
                   "/c/e.txt": (2, ["/c/e.txt", "/c/f.txt"])}


def test_lemmatize_with_a_callers_lemmatizer(spark, table_dir):
    table_dir("corpus_files", rows())
    tokens = corpus.document_tokens_of(spark.read.parquet(f"{table_dir.folder}/corpus_files.parquet"))
    loads = spark.sparkContext.accumulator(0)

    def make():
        loads.add(1)
        return lambda words: [w.lower().rstrip("s") for w in words]

    out = corpus.lemmatize_with(tokens, make)
    got = {(r.token, r.lemma) for r in out.collect()}
    assert ("Rain", "rain") in got and ("end", "end") in got
    assert out.count() == tokens.count()
    assert 0 < loads.value <= 2 * out.rdd.getNumPartitions()


def test_token_frequency_index_and_rarest(spark, table_dir):
    table_dir("corpus_files", rows())
    folder = table_dir.folder
    filtered = corpus.stop_words_removed(spark, folder).collect()
    freq = {}
    for r in filtered:
        for t in r.filtered:
            freq[t] = freq.get(t, 0) + 1
    order = sorted(freq, key=lambda t: (-freq[t], t))
    got = {r.token: (r.frequency, r.token_index)
           for r in corpus.token_frequency_index(spark, folder).collect()}
    assert got == {t: (freq[t], i) for i, t in enumerate(order)}
    rarest = order[-1]
    want = sorted((r.file_path, i) for r in filtered for i, t in enumerate(r.filtered)
                  if t == rarest)
    occ = corpus.rarest_token_occurrences(spark, folder).collect()
    assert sorted((r.file_path, r.position) for r in occ) == want
    assert {r.token_index for r in occ} == {len(order) - 1}


def test_pivot_has_a_row_per_stem_and_a_column_per_shelf(spark):
    filtered = spark.createDataFrame(
        [("/c/v2/tales/a.txt", "a", ["late"]), ("/c/v1/tales/a.txt", "a", ["river"]),
         ("/c/v1/maps/a.txt", "a", []), ("/c/v1/maps/b.txt", "b", ["hill", "hill"])],
        "file_path string, stem string, filtered array<string>")
    wide = corpus.label_token_pivot_of(filtered)
    assert wide.columns == ["stem", "maps", "tales"]
    assert sorted(map(tuple, wide.collect())) == [
        ("a", [], ["river"]), ("b", ["hill", "hill"], None)]


def test_only_spaces_at_the_very_end_are_cut(spark):
    rows = spark.createDataFrame([("A b \u0085",), ("a  ",), ("a \t\n",)], "text string")
    found = [r[0] for r in rows.select(T.whitespace_tokens(F.col("text"))).collect()]
    assert found == [["a", "b", "\u0085"], ["a", " "], ["a"]]


def test_terms_are_looked_up_without_moving_words(spark, monkeypatch):
    files = spark.createDataFrame([("a", "Rivers' banks, the RIVERS ran 3 times"), ("b", ""), ("c", None), ("d", "of it")],
                                  "file_path string, content string")
    lemmas = spark.createDataFrame([("rivers", "river"), ("banks", "bank"), ("ran", "of")], "form string, lemma string")
    found = corpus.document_terms_of(files, lemmas)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert dict(found.collect())["a"] == ["river", "bank", "river", "times"]
    monkeypatch.setattr(corpus, "MAX_LOOKUP_LEMMAS", 2)  # a table that is too large is joined
    assert sorted(corpus.document_terms_of(files, lemmas).collect()) == sorted(found.collect())
