"""Corpus jobs: documents, lines, words, whitespace tokens, lemmas and terms.

The corpus is a table with one row per file (``file_path``, ``content``).
Per-document work stays inside the row; jobs that need per-term or
per-word totals explode to a long table and let Spark aggregate it with
map-side partial aggregation, so hot words do not concentrate in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, functions as F

from latentspark.functions import text as T
from latentspark.operators.broadcast import broadcast_if_small
from latentspark.operators.ranking import dense_index
from latentspark.sources import tables

# Lemma tables are small fixed lookups; above this many rows the join
# falls back to a shuffled join.
MAX_BROADCAST_LEMMAS = 5_000_000
MAX_LOOKUP_LEMMAS = 200_000  # held by every task that looks up lemmas in place
LOOKUP_ROWS = 500            # documents whose words a task looks up at a time


# ---------------------------------------------------------------------------
# Documents, lines and words
# ---------------------------------------------------------------------------

def documents_of(corpus: DataFrame) -> DataFrame:
    """One row per file: path, file name, stem and newline-flattened text."""
    name = T.file_name(F.col("file_path"))
    return corpus.select(
        "file_path",
        name.alias("file_name"),
        T.file_stem(name).alias("stem"),
        T.flatten_newlines(F.col("content")).alias("text"),
    )


def lines_of(corpus: DataFrame) -> DataFrame:
    """One row per line of every file, numbered from 1."""
    return corpus.select(
        "file_path",
        F.posexplode(T.split_lines(F.col("content"))).alias("pos", "line"),
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def line_words_of(lines: DataFrame) -> DataFrame:
    """One row per space-separated word of every line, numbered from 0."""
    return lines.select(
        "file_path", "line_no",
        F.posexplode(T.split_words(F.col("line"))).alias("word_no", "word"),
    ).select("file_path", "line_no", F.col("word_no").cast("int"), "word")


def word_counts_of(words: DataFrame) -> DataFrame:
    """Occurrences and files per distinct word (classic word count)."""
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("file_path").alias("files"),
    )


def duplicates_of(corpus: DataFrame) -> DataFrame:
    """Groups of files with byte-identical content.

    Files are grouped by a SHA-256 digest and byte length of the content, so
    only fixed-size keys are shuffled instead of whole texts.
    """
    grouped = corpus.groupBy(
        F.sha2(F.col("content"), 256).alias("digest"),
        F.octet_length("content").alias("octets"),
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("file_path").alias("keep_path"),
        F.sort_array(F.collect_list("file_path")).alias("paths"),
        F.min("size_bytes").alias("size_bytes"),
    )
    return grouped.where("copies >= 2").select("keep_path", "copies", "paths", "size_bytes")


# ---------------------------------------------------------------------------
# Whitespace tokens, stop words and the token frequency index
# ---------------------------------------------------------------------------

def whitespace_tokens_of(corpus: DataFrame) -> DataFrame:
    """Lower-case whitespace tokens of each document's flattened text."""
    text = T.flatten_newlines(F.col("content"))
    return corpus.select("file_path", T.whitespace_tokens(text).alias("tokens"))


def stop_words_removed_of(corpus: DataFrame) -> DataFrame:
    """Whitespace tokens without the default English stop words, with the stem."""
    name = T.file_name(F.col("file_path"))
    tokens = corpus.select(
        "file_path",
        T.file_stem(name).alias("stem"),
        T.whitespace_tokens(T.flatten_newlines(F.col("content"))).alias("tokens"),
    )
    remover = StopWordsRemover(inputCol="tokens", outputCol="filtered",
                               stopWords=list(T.english_stop_words()), caseSensitive=False)
    return remover.transform(tokens).select("file_path", "stem", "filtered")


def first_label_tokens_of(filtered: DataFrame) -> DataFrame:
    """Tokens of the document with the smallest stem (then smallest path)."""
    first = filtered.orderBy("stem", "file_path").limit(1)
    return first.select(
        "stem", "file_path",
        F.posexplode("filtered").alias("position", "token"),
    ).select("stem", "file_path", F.col("position").cast("int"), "token")


def token_frequencies_of(filtered: DataFrame) -> DataFrame:
    """Occurrences of every distinct filtered token."""
    return (filtered.select(F.explode("filtered").alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("frequency")))


def token_frequency_index_of(filtered: DataFrame) -> DataFrame:
    """Dense index of tokens by falling frequency, ties by token."""
    freq = token_frequencies_of(filtered)
    return dense_index(freq, [F.col("frequency").desc(), F.col("token").asc()],
                       "token_index").select("token", "frequency", "token_index")


def rarest_token_occurrences_of(filtered: DataFrame) -> DataFrame:
    """Every occurrence of the token with the largest frequency index."""
    freq = token_frequencies_of(filtered)
    # The largest index goes to the last token in (frequency desc, token asc)
    # order; its index is the number of distinct tokens minus one.
    last = freq.orderBy(F.col("frequency").asc(), F.col("token").desc()).limit(1)
    count = freq.agg((F.count(F.lit(1)) - 1).alias("token_index"), F.lit(1).alias("one"))
    target = last.withColumn("one", F.lit(1)).join(F.broadcast(count), "one").drop("one")
    occurrences = filtered.select(
        "file_path", F.posexplode("filtered").alias("position", "token"))
    return occurrences.join(F.broadcast(target.select("token", "token_index")), "token").select(
        "file_path", F.col("position").cast("int"), "token", "token_index")


def label_token_pivot_of(filtered: DataFrame) -> DataFrame:
    """Wide table: one row per document stem, one column per shelf with its filtered tokens.

    A shelf is the folder that holds the file.  Shelves stay few while stems
    grow with the collection, so the stems are the rows.  A stem that lies on a
    shelf more than once takes the tokens of its smallest path there.
    """
    shelf = F.element_at(F.split("file_path", "/"), -2)
    return (filtered.withColumn("shelf", shelf).groupBy("stem").pivot("shelf")
            .agg(F.min_by("filtered", "file_path")))


# ---------------------------------------------------------------------------
# Lemmas and index terms
# ---------------------------------------------------------------------------

def document_tokens_of(corpus: DataFrame) -> DataFrame:
    """Every word token with its 0-based position, as written."""
    return corpus.select(
        "file_path", F.posexplode(T.word_tokens(F.col("content"))).alias("position", "token"),
    ).select("file_path", F.col("position").cast("int"), "token")


def lemmatize(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Attach the lemma of each token's lower-case form, else that form."""
    lookup = broadcast_if_small(lemmas.select("form", "lemma"), MAX_BROADCAST_LEMMAS)
    lowered = tokens.withColumn("form", F.lower("token"))
    return (lowered.join(lookup, "form", "left")
            .withColumn("lemma", F.coalesce(F.col("lemma"), F.col("form")))
            .drop("form"))


def lemmatize_with(tokens: DataFrame,
                   make_lemmatizer: Callable[[], Callable[[list[str]], list[str]]]) -> DataFrame:
    """Attach lemmas from a caller's own lemmatizer instead of the lookup table.

    ``make_lemmatizer`` is called once per task (loading a model is often
    slow) and returns a function from a list of tokens to their lemmas.
    Tokens travel to it in Arrow batches; the rows keep their columns.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema.fields)

    def apply(batches):
        lemmatizer = make_lemmatizer()
        for pdf in batches:
            pdf["lemma"] = lemmatizer(pdf["token"].tolist()) if len(pdf) else []
            yield pdf

    return tokens.mapInPandas(apply, f"{schema}, lemma string")


def document_lemmas_of(corpus: DataFrame, lemmas: DataFrame) -> DataFrame:
    return lemmatize(document_tokens_of(corpus), lemmas).select(
        "file_path", "position", "token", "lemma")


def term_occurrences_of(corpus: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Long table of index terms: (file_path, position, term).

    Lemmas that are not three or more letters, or are stop words, are dropped.
    """
    lemmatized = lemmatize(document_tokens_of(corpus), lemmas)
    return (lemmatized.where(T.is_term(F.col("lemma")) & ~T.is_stop_word(F.col("lemma")))
            .select("file_path", "position", F.col("lemma").alias("term")))


def terms_from_text(text: DataFrame, lemmas: DataFrame, key: str) -> DataFrame:
    """The index-term rule applied to any keyed text column ``text``.

    Returns (key, position, term); used for search probes and new files.
    """
    tokens = text.select(
        key, F.posexplode(T.word_tokens(F.col("text"))).alias("position", "token"))
    lemmatized = lemmatize(tokens, lemmas)
    return (lemmatized.where(T.is_term(F.col("lemma")) & ~T.is_stop_word(F.col("lemma")))
            .select(key, F.col("position").cast("int"), F.col("lemma").alias("term")))


def _lemma_lookup(lemmas: DataFrame) -> tuple[pa.Array, pa.Array] | None:
    """The forms and lemmas of a table that every task can hold; None if it is larger or repeats a form."""
    found = lemmas.select("form", "lemma").where("form is not null").limit(MAX_LOOKUP_LEMMAS + 1).toArrow()
    form, lemma = (found[c].combine_chunks().cast(pa.string()) for c in ("form", "lemma"))
    return (form, lemma) if len(form) <= MAX_LOOKUP_LEMMAS and pc.count_distinct(form).as_py() == len(form) else None


def document_terms_of(corpus: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Ordered term array of every document; [] when nothing survives.

    Lemmas are looked up where a document's text is, so no word is shuffled.  A lemma
    table that is too large for that is joined.
    """
    lookup = _lemma_lookup(lemmas)
    if lookup is None:
        return _joined_document_terms(corpus, lemmas)
    known, lemma_of = lookup

    def lemmatize_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, LOOKUP_ROWS):
                part = batch.slice(begin, LOOKUP_ROWS)
                words = part["terms"].flatten()
                found = pc.coalesce(lemma_of.take(pc.index_in(words, value_set=known)), words)
                ends = np.append(0, np.cumsum(pc.list_value_length(part["terms"]).to_numpy(zero_copy_only=False)))
                terms = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)
                yield pa.RecordBatch.from_arrays([part["file_path"], terms], ["file_path", "terms"])

    words = F.transform(T.word_tokens(F.col("content")), lambda word: F.lower(word))
    return (corpus.select("file_path", words.alias("terms"))
            .mapInArrow(lemmatize_batch, "file_path string, terms array<string>")
            .select("file_path", F.filter("terms", lambda t: T.is_term(t) & ~T.is_stop_word(t)).alias("terms")))


def _joined_document_terms(corpus: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Every document contributes a marker row, so that empty ones keep a row without a join of their own."""
    occ = term_occurrences_of(corpus, lemmas).select(
        "file_path", F.struct("position", "term").alias("item"))
    markers = corpus.select("file_path", F.lit(None).cast("struct<position:int,term:string>").alias("item"))
    grouped = occ.unionByName(markers).groupBy("file_path").agg(
        F.sort_array(F.collect_list("item")).alias("items"))
    return grouped.select("file_path", F.col("items.term").alias("terms"))


def unknown_word_counts_of(corpus: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Letter-only words of three or more letters that the lemma table lacks."""
    lookup = broadcast_if_small(lemmas.select("form").distinct(), MAX_BROADCAST_LEMMAS)
    words = (document_tokens_of(corpus)
             .select("file_path", F.lower("token").alias("word"))
             .where(T.is_term(F.col("word"))))
    unknown = words.join(lookup, words["word"] == lookup["form"], "left_anti")
    return unknown.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("file_path").alias("documents"),
    ).withColumn("stop_word", T.is_stop_word(F.col("word")))


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def corpus_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents_of(tables.corpus_files(spark, data_dir))


def corpus_lines(spark, data_dir):
    return lines_of(tables.corpus_files(spark, data_dir))


def corpus_line_words(spark, data_dir):
    return line_words_of(lines_of(tables.corpus_files(spark, data_dir)))


def line_word_counts(spark, data_dir):
    return word_counts_of(corpus_line_words(spark, data_dir))


def duplicate_documents(spark, data_dir):
    return duplicates_of(tables.corpus_files(spark, data_dir))


def whitespace_tokens(spark, data_dir):
    return whitespace_tokens_of(tables.corpus_files(spark, data_dir))


def stop_words_removed(spark, data_dir):
    return stop_words_removed_of(tables.corpus_files(spark, data_dir))


def first_label_tokens(spark, data_dir):
    return first_label_tokens_of(stop_words_removed(spark, data_dir))


def token_frequency_index(spark, data_dir):
    return token_frequency_index_of(stop_words_removed(spark, data_dir))


def rarest_token_occurrences(spark, data_dir):
    return rarest_token_occurrences_of(stop_words_removed(spark, data_dir))


def label_token_pivot(spark, data_dir):
    return label_token_pivot_of(stop_words_removed(spark, data_dir))


def document_lemmas(spark, data_dir):
    return document_lemmas_of(tables.corpus_files(spark, data_dir),
                              tables.lemma_forms(spark, data_dir))


def document_terms(spark, data_dir):
    return document_terms_of(tables.corpus_files(spark, data_dir),
                             tables.lemma_forms(spark, data_dir))


def unknown_word_counts(spark, data_dir):
    return unknown_word_counts_of(tables.corpus_files(spark, data_dir),
                                  tables.lemma_forms(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL over a view named corpus_files
# ---------------------------------------------------------------------------

CORPUS_DOCUMENTS_SQL = r"""
WITH named AS (
  SELECT file_path, content, regexp_extract(file_path, '([^/]*)$', 1) AS file_name
  FROM corpus_files
)
SELECT file_path, file_name,
       CASE WHEN regexp_extract(file_name, '(?s)^(.+)\.[^.]*$', 1) = '' THEN file_name
            ELSE regexp_extract(file_name, '(?s)^(.+)\.[^.]*$', 1) END AS stem,
       replace(content, chr(10), ' ') AS text
FROM named
"""

DUPLICATE_DOCUMENTS_SQL = """
SELECT min(file_path) AS keep_path, count(*) AS copies,
       list_sort(list(file_path)) AS paths, min(size_bytes) AS size_bytes
FROM corpus_files
GROUP BY content
HAVING count(*) >= 2
"""

CORPUS_LINES_SQL = r"""
WITH bodies AS (
  SELECT file_path, string_split(regexp_replace(content, '\n$', ''), chr(10)) AS lines
  FROM corpus_files WHERE content <> ''
)
SELECT file_path, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no,
       unnest(lines) AS line
FROM bodies
"""

# Characters trimmed from the end of a line before it is split into words:
# the Unicode white space characters and the separators U+001C to U+001F.
_TRAILING_SPACE_CHARS = " || ".join(
    f"chr({c})" for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000, *range(0x1C, 0x20)])

CORPUS_LINE_WORDS_SQL = f"""
WITH lines AS ({CORPUS_LINES_SQL}),
split AS (
  SELECT file_path, line_no, string_split(rtrim(line, {_TRAILING_SPACE_CHARS}), ' ') AS words
  FROM lines
)
SELECT file_path, line_no, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS word_no,
       unnest(words) AS word
FROM split
"""

LINE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT file_path) AS files
FROM ({CORPUS_LINE_WORDS_SQL}) w
GROUP BY word
"""

WHITESPACE_TOKENS_SQL = r"""
WITH bodies AS (
  SELECT file_path,
         regexp_replace(lower(replace(content, chr(10), ' ')), '[ \t\n\x0B\f\r]+$', '') AS body
  FROM corpus_files
)
SELECT file_path,
       CASE WHEN body = '' THEN CAST([] AS VARCHAR[])
            ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]') END AS tokens
FROM bodies
"""
