"""Latent semantic indexing: fit a TF-IDF + truncated SVD index and search it.

Fit
    corpus -> ordered index terms per document (lemmatized, filtered)
           -> vocabulary: the ``size`` terms of highest corpus count
           -> TF-IDF rows, packed inside each document's task
           -> truncated SVD in few passes over them: sigma and V
           -> term factors (V, V*sigma, unit rows) and document factors
              (US = A V, U = US / sigma, unit rows), all keyed tables.
    Each stage runs when something asks for it, once.

Only the vocabulary and V (both bounded by ``size`` x ``k``) are held on the
Spark driver; everything that grows with the corpus stays distributed.

Search
    Probes (terms, documents, free-text queries) become vectors in concept
    space and are scored against every document or term with the blocked
    similarity operator; a window keeps the ten best per probe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from latentspark.functions.vectors import scale, unit_or_null
from latentspark.operators.factorize import TruncatedSVD
from latentspark.operators.ranking import top_k_per_group
from latentspark.operators.similarity import top_k_matches
from latentspark.operators.sparse_svd import ROWS, pack_entries, truncated_svd
from latentspark.plans import corpus as C
from latentspark.session import ensure_checkpoint_dir
from latentspark.sources import tables

DEFAULT_RANK = 90
DEFAULT_VOCABULARY = 20_000
DEFAULT_RESULTS = 10
SCORE_DECIMALS = 9  # scores that agree so far are ties
BATCH_ROWS = 500    # documents that a task turns into numbers at a time
# Relative norm below which a scaled row counts as zero (no direction).
ZERO_NORM = 1e-9


@dataclass
class SemanticIndex:
    """A fitted index: keyed tables plus the small factors held on the Spark driver."""
    vocabulary: DataFrame         # term_id, term, cf, df, idf
    weights: DataFrame            # file_path, term_id, term, tf, tfidf
    term_concepts: DataFrame      # term_id, term, v, vs, vs_unit
    document_concepts: DataFrame  # file_path, u, us, us_unit
    svd: TruncatedSVD
    n_docs: int
    n_terms: int
    lemmas: DataFrame

    @property
    def rank(self) -> int:
        return self.svd.rank

    @cached_property
    def term_weights(self) -> pd.DataFrame:
        """(term_id, term, idf) in order of term_id; as large as the vocabulary, which is limited."""
        found = self.vocabulary.select("term_id", "term", "idf").collect()
        return pd.DataFrame(found, columns=["term_id", "term", "idf"]).sort_values("term_id")

    def singular_values(self, spark: SparkSession) -> DataFrame:
        pdf = pd.DataFrame({"concept": np.arange(self.rank, dtype=np.int32),
                            "sigma": self.svd.sigma.astype(float)})
        return spark.createDataFrame(pdf, "concept int, sigma double")


def _resolve(value, default):
    """Empty or missing arguments take the default."""
    if value is None or (isinstance(value, str) and value.strip() == ""):
        return default
    return int(value)


def term_factors(spark, vocab_pdf: pd.DataFrame, svd: TruncatedSVD) -> DataFrame:
    v = svd.v
    vs = v * svd.sigma[None, :]
    norms = np.sqrt((vs ** 2).sum(axis=1)) if vs.size else np.zeros(len(vocab_pdf))
    limit = ZERO_NORM * (norms.max() if norms.size else 0.0)
    unit = [(row / n).tolist() if n > limit and n > 0 else None for row, n in zip(vs, norms)]
    pdf = pd.DataFrame({
        "term_id": vocab_pdf["term_id"].astype(np.int32),
        "term": vocab_pdf["term"],
        "v": [list(map(float, row)) for row in v],
        "vs": [list(map(float, row)) for row in vs],
        "vs_unit": unit,
    })
    return spark.createDataFrame(
        pdf, "term_id int, term string, v array<double>, vs array<double>, vs_unit array<double>")


def vocabulary_of(doc_terms: DataFrame, n_docs: int, size: int) -> pd.DataFrame:
    """(term_id, term, cf, df, idf): the ``size`` terms of highest corpus count.

    Cut to ``size`` rows, so it may live on the Spark driver; ties in corpus
    count go to the smaller term.  Terms are counted before anything is shuffled.
    """
    every = F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("cf"), F.lit(0).alias("df")))
    once = F.transform(F.array_distinct("terms"),
                       lambda t: F.struct(t.alias("term"), F.lit(0).alias("cf"), F.lit(1).alias("df")))
    top = (doc_terms.select(F.inline(F.concat(every, once)))
           .groupBy("term").agg(F.sum("cf").alias("cf"), F.sum("df").alias("df"))
           .orderBy(F.col("cf").desc(), F.col("term").asc()).limit(size).collect())
    vocabulary = pd.DataFrame({
        "term_id": np.arange(len(top), dtype=np.int32),
        "term": [r["term"] for r in top],
        "cf": np.array([r["cf"] for r in top], dtype=np.int64),
        "df": np.array([r["df"] for r in top], dtype=np.int64),
    })
    vocabulary["idf"] = np.log((n_docs + 1.0) / (vocabulary["df"].to_numpy() + 1.0))
    return vocabulary


def document_weights(doc_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(file_path, term_id, term, tf, tfidf) of every index term of every document."""
    # The index parameters limit the vocabulary: a proven bound for broadcasting.
    known = F.broadcast(vocabulary.select("term", "term_id", "idf"))
    return (doc_terms.select("file_path", F.explode("terms").alias("term")).join(known, "term")
            .groupBy("file_path", "term_id", "term", "idf").agg(F.count(F.lit(1)).alias("tf"))
            .select("file_path", "term_id", "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")))


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of ``BATCH_ROWS``, which limits the memory of what is computed from them."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(begin, BATCH_ROWS)


def _tfidf_rows(terms: pa.ListArray, vocabulary: pa.Array, idf: np.ndarray):
    """(row, term_id, tfidf) of a batch's index terms, sorted by row and term."""
    found = pc.fill_null(pc.index_in(terms.flatten(), value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
    key, count = np.unique((row * len(idf) + found)[found >= 0], return_counts=True)
    return key // len(idf), key % len(idf), count * idf[key % len(idf)]


def svd_of_terms(doc_terms: DataFrame, vocabulary: pd.DataFrame, n_docs: int, k: int,
                 more_rows: Callable[[np.ndarray], np.ndarray] | None = None) -> TruncatedSVD:
    """Truncated SVD of the TF-IDF matrix of ``doc_terms`` over a vocabulary.

    ``more_rows`` stands for documents known in another form, as in ``truncated_svd``.
    """
    idf = vocabulary["idf"].to_numpy()
    if not len(idf):
        return TruncatedSVD(np.zeros(0), np.zeros((0, 0)), n_docs, 0)
    known = pa.array(vocabulary["term"], pa.string())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            packed = pack_entries(*_tfidf_rows(batch["terms"], known, idf))
            yield pa.RecordBatch.from_arrays([pa.array(packed[c], pa.binary()) for c in packed], list(packed))

    return truncated_svd(doc_terms.select("terms").mapInArrow(pack, ROWS).checkpoint(), k, n_docs, len(idf),
                         more_rows)


class FittedIndex(SemanticIndex):
    """An index over a corpus whose stages run when they are first needed."""

    def __init__(self, corpus: DataFrame, lemmas: DataFrame, k: int, size: int):
        ensure_checkpoint_dir(corpus.sparkSession)
        self.corpus, self.lemmas, self.k, self.size = corpus, lemmas, k, size

    @cached_property
    def doc_terms(self) -> DataFrame:
        return C.document_terms_of(self.corpus, self.lemmas).checkpoint()

    @cached_property
    def n_docs(self) -> int:
        return self.doc_terms.count()

    @cached_property
    def term_weights(self) -> pd.DataFrame:
        return vocabulary_of(self.doc_terms, self.n_docs, self.size)

    @property
    def n_terms(self) -> int:
        return len(self.term_weights)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self.corpus.sparkSession.createDataFrame(
            self.term_weights, "term_id int, term string, cf long, df long, idf double")

    @cached_property
    def weights(self) -> DataFrame:
        return document_weights(self.doc_terms, self.vocabulary)

    @cached_property
    def svd(self) -> TruncatedSVD:
        return svd_of_terms(self.doc_terms, self.term_weights, self.n_docs, self.k)

    @cached_property
    def term_concepts(self) -> DataFrame:
        return term_factors(self.corpus.sparkSession, self.term_weights, self.svd)

    @cached_property
    def document_concepts(self) -> DataFrame:
        return factor_rows(document_vectors(self.doc_terms, self), self.svd.sigma)


def fit_index(spark: SparkSession, corpus: DataFrame, lemmas: DataFrame,
              k=DEFAULT_RANK, size=DEFAULT_VOCABULARY) -> SemanticIndex:
    """The semantic index of a corpus (``file_path``, ``content``)."""
    return FittedIndex(corpus, lemmas, _resolve(k, DEFAULT_RANK), _resolve(size, DEFAULT_VOCABULARY))


def document_vectors(doc_terms: DataFrame, index: SemanticIndex, key: str = "file_path",
                     keep_terms: bool = False) -> DataFrame:
    """(key, us): each document's TF-IDF row times V, zeros for no index term.

    V holds at most ``size`` x ``k`` doubles, so every task gets it and nothing is shuffled.
    """
    weights, v = index.term_weights, index.svd.v
    known, idf = pa.array(weights["term"], pa.string()), weights["idf"].to_numpy()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            us = np.zeros((batch.num_rows, v.shape[1]))
            if len(idf):
                row, term, value = _tfidf_rows(batch["terms"], known, idf)
                first = np.flatnonzero(np.diff(row, prepend=-1))
                for begin, end in zip(first, np.append(first[1:], len(row))):
                    us[row[begin]] = value[begin:end] @ v[term[begin:end]]
            ends = np.arange(len(us) + 1, dtype=np.int32) * us.shape[1]
            vectors = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(us.ravel()))
            found = [batch[key], vectors] + ([batch["terms"]] if keep_terms else [])
            yield pa.RecordBatch.from_arrays(found, columns)

    columns = [key, "us", "terms"] if keep_terms else [key, "us"]
    schema = f"{key} {doc_terms.schema[key].dataType.simpleString()}, us array<double>"
    return doc_terms.select(key, "terms").mapInArrow(
        project, schema + (", terms array<string>" if keep_terms else ""))


def factor_rows(us: DataFrame, sigma: np.ndarray, key: str = "file_path") -> DataFrame:
    """(key, u, us, us_unit): U = US / sigma and unit-length US rows.

    A row whose norm is below ``ZERO_NORM`` times the largest norm of the
    frame has no direction, and its ``us_unit`` is null.
    """
    sig = (F.array(*[F.lit(float(x)) for x in sigma]) if len(sigma)
           else F.array().cast("array<double>"))
    with_u = us.select(key, F.zip_with("us", sig, lambda a, s: a / s).alias("u"), "us")
    with_norm = with_u.withColumn(
        "norm", F.sqrt(F.aggregate("us", F.lit(0.0), lambda acc, x: acc + x * x)))
    with_norm = with_norm.checkpoint(eager=True)
    max_norm = with_norm.agg(F.max("norm")).first()[0] or 0.0
    return with_norm.select(
        key, "u", "us",
        unit_or_null(F.col("us"), F.col("norm"), ZERO_NORM * max_norm).alias("us_unit"))


# ---------------------------------------------------------------------------
# Index cache: one fit per session, state of the tables and parameters
# ---------------------------------------------------------------------------

_INDEXES: dict = {}


def index_for(spark: SparkSession, data_dir: str, k=DEFAULT_RANK,
              size=DEFAULT_VOCABULARY) -> SemanticIndex:
    """Fit (once per session and parameters) the index of a data folder."""
    tables_now = tables.fingerprint(spark, data_dir, "corpus_files", "lemma_forms")
    key = (spark.sparkContext.applicationId, tables_now, _resolve(k, DEFAULT_RANK),
           _resolve(size, DEFAULT_VOCABULARY))
    if key not in _INDEXES:
        _INDEXES[key] = fit_index(spark, tables.corpus_files(spark, data_dir),
                                  tables.lemma_forms(spark, data_dir), k, size)
    return _INDEXES[key]


# ---------------------------------------------------------------------------
# Concept summaries
# ---------------------------------------------------------------------------

def concept_entries(factors: DataFrame, key_cols: list[str], vec: str,
                    concepts: int) -> DataFrame:
    return factors.select(*key_cols, F.posexplode(vec).alias("concept", "weight")).where(
        F.col("concept") < concepts)


def concept_top_terms_of(index: SemanticIndex, concepts: int = 3, n: int = 4) -> DataFrame:
    entries = concept_entries(index.term_concepts, ["term_id", "term"], "v", concepts)
    ranked = top_k_per_group(entries, ["concept"],
                             [F.round("weight", 9).desc(), F.col("term_id").asc()], n)
    return ranked.select(F.col("concept").cast("int"), "rank", "term_id", "term", "weight")


def concept_top_documents_of(index: SemanticIndex, concepts: int = 3, n: int = 4) -> DataFrame:
    entries = concept_entries(index.document_concepts, ["file_path"], "u", concepts)
    ranked = top_k_per_group(entries, ["concept"],
                             [F.round("weight", 9).desc(), F.col("file_path").asc()], n)
    return ranked.select(F.col("concept").cast("int"), "rank", "file_path", "weight")


def matrix_shapes_of(spark, index: SemanticIndex) -> DataFrame:
    rows = [("A", index.n_docs, index.n_terms), ("V", index.n_terms, index.rank),
            ("U", index.n_docs, index.rank)]
    return spark.createDataFrame(rows, "matrix string, rows long, cols long")


# ---------------------------------------------------------------------------
# Probes
# ---------------------------------------------------------------------------

def probe_terms(index: SemanticIndex, probes: DataFrame) -> DataFrame:
    """Index terms of each probe text: (probe_id, position, term)."""
    return C.terms_from_text(probes.select("probe_id", F.col("probe").alias("text")),
                             index.lemmas, "probe_id")


def term_probes(index: SemanticIndex, probes: DataFrame) -> DataFrame:
    """Term probes that reduce to exactly one vocabulary term: (probe_id, term_id)."""
    terms = probe_terms(index, probes.where(F.col("kind") == "term"))
    known = terms.join(F.broadcast(index.vocabulary.select("term", "term_id")), "term")
    per_probe = known.groupBy("probe_id").agg(
        F.countDistinct("term_id").alias("n"), F.min("term_id").alias("term_id"))
    return per_probe.where("n = 1").select("probe_id", "term_id")


def query_term_weights_of(index: SemanticIndex, probes: DataFrame) -> DataFrame:
    terms = probe_terms(index, probes.where(F.col("kind") == "query"))
    known = terms.join(F.broadcast(index.vocabulary.select("term", "term_id", "idf")), "term")
    return (known.groupBy("probe_id", "term_id", "term", "idf")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select("probe_id", "term_id", "term", "occurrences",
                    (F.col("occurrences") * F.col("idf")).alias("weight")))


def _query_vectors(index: SemanticIndex, probes: DataFrame) -> DataFrame:
    weights = query_term_weights_of(index, probes)
    r = index.rank
    zeros = F.array_repeat(F.lit(0.0), r)
    scaled = (weights.join(F.broadcast(index.term_concepts.select("term_id", "v")), "term_id")
              .select("probe_id", scale(F.col("v"), F.col("weight")).alias("w")))
    return scaled.groupBy("probe_id").agg(
        F.aggregate(F.collect_list("w"), zeros,
                    lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)).alias("q"))


def documents_for_term_of(index: SemanticIndex, probes: DataFrame,
                          n: int = DEFAULT_RESULTS) -> DataFrame:
    q = (term_probes(index, probes)
         .join(F.broadcast(index.term_concepts.select("term_id", "v")), "term_id")
         .select("probe_id", F.col("v").alias("q")))
    return top_k_matches(q, "probe_id", "q", index.document_concepts, "file_path", "us",
                         n, right_rows=index.n_docs)


def terms_for_term_of(index: SemanticIndex, probes: DataFrame,
                      n: int = DEFAULT_RESULTS) -> DataFrame:
    tc = index.term_concepts.where(F.col("vs_unit").isNotNull())
    q = (term_probes(index, probes).join(F.broadcast(tc.select("term_id", "vs_unit")), "term_id")
         .select("probe_id", F.col("vs_unit").alias("q")))
    found = top_k_matches(q, "probe_id", "q", tc, "term_id", "vs_unit", n,
                          right_rows=index.n_terms)
    names = F.broadcast(index.vocabulary.select("term_id", "term"))
    return found.join(names, "term_id").select("probe_id", "rank", "term_id", "term", "score")


def documents_for_document_of(index: SemanticIndex, probes: DataFrame,
                              n: int = DEFAULT_RESULTS) -> DataFrame:
    docs = index.document_concepts.where(F.col("us_unit").isNotNull())
    p = probes.where(F.col("kind") == "doc").select("probe_id", F.col("probe").alias("file_path"))
    q = p.join(docs.select("file_path", "us_unit"), "file_path").select(
        "probe_id", F.col("us_unit").alias("q"))
    return top_k_matches(q, "probe_id", "q", docs, "file_path", "us_unit", n)


def documents_for_query_of(index: SemanticIndex, probes: DataFrame,
                           n: int = DEFAULT_RESULTS) -> DataFrame:
    q = _query_vectors(index, probes)
    return top_k_matches(q, "probe_id", "q", index.document_concepts, "file_path", "us",
                         n, right_rows=index.n_docs)


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def term_vocabulary(spark, data_dir):
    return index_for(spark, data_dir).vocabulary


def document_term_weights(spark, data_dir):
    return index_for(spark, data_dir).weights


def singular_values(spark, data_dir):
    return index_for(spark, data_dir).singular_values(spark)


def term_concepts(spark, data_dir):
    return index_for(spark, data_dir).term_concepts


def document_concepts(spark, data_dir):
    return index_for(spark, data_dir).document_concepts


def concept_top_terms(spark, data_dir):
    return concept_top_terms_of(index_for(spark, data_dir))


def concept_top_documents(spark, data_dir):
    return concept_top_documents_of(index_for(spark, data_dir))


def matrix_shapes(spark, data_dir):
    return matrix_shapes_of(spark, index_for(spark, data_dir))


def query_term_weights(spark, data_dir):
    return query_term_weights_of(index_for(spark, data_dir), tables.search_probes(spark, data_dir))


def documents_for_term(spark, data_dir):
    return documents_for_term_of(index_for(spark, data_dir), tables.search_probes(spark, data_dir))


def terms_for_term(spark, data_dir):
    return terms_for_term_of(index_for(spark, data_dir), tables.search_probes(spark, data_dir))


def documents_for_document(spark, data_dir):
    return documents_for_document_of(index_for(spark, data_dir),
                                     tables.search_probes(spark, data_dir))


def documents_for_query(spark, data_dir):
    return documents_for_query_of(index_for(spark, data_dir), tables.search_probes(spark, data_dir))
