"""Corpus jobs equal their SQL versions run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from latentspark.plans import corpus
from test_corpus import rows

EXTRA = [("/c/.profile", "x\r\ny", 4), ("/c/archive.tar.gz", "Ünï\n", 7),
         ("/c/_under", "a", 1), ("/d/b.txt", "Rain rain, rain\nthe  end\n", 25),
         ("/c/ws.txt", "wide\u3000\nnbsp\xa0 x\x1f\n\n  \nlast", 20)]

CASES = [(corpus.corpus_documents, corpus.CORPUS_DOCUMENTS_SQL),
         (corpus.duplicate_documents, corpus.DUPLICATE_DOCUMENTS_SQL),
         (corpus.corpus_lines, corpus.CORPUS_LINES_SQL),
         (corpus.corpus_line_words, corpus.CORPUS_LINE_WORDS_SQL),
         (corpus.line_word_counts, corpus.LINE_WORD_COUNTS_SQL),
         (corpus.whitespace_tokens, corpus.WHITESPACE_TOKENS_SQL)]


def _duck(folder, sql):
    con = duckdb.connect()
    path = f"{folder}/corpus_files.parquet"
    source = f"{path}/**/*.parquet" if os.path.isdir(path) else path
    con.execute(f"CREATE VIEW corpus_files AS SELECT * FROM read_parquet('{source}')")
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r)
                   for r in con.execute(sql).fetchall()), key=repr)


def _spark(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r)
                   for r in df.collect()), key=repr)


@pytest.mark.parametrize("job,sql", CASES)
def test_against_sql(spark, table_dir, small_dir, job, sql):
    built = rows() + [(p, c, n, rows()[0][3]) for p, c, n in EXTRA]
    table_dir("corpus_files", built)
    for folder in (table_dir.folder, small_dir):
        assert _spark(job(spark, folder)) == _duck(folder, sql)
