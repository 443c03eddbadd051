"""Hashed term features: bucket counts, TF-IDF over buckets and its SVD.

Tokens are hashed into a fixed number of buckets by Spark ML's feature
hasher (32-bit MurmurHash3, seed 42, non-negative modulo), which runs in the
JVM.  Counting is narrow: each document's sparse vector is produced inside
its own task, so nothing is shuffled until the document frequencies, which
are a partial aggregation over at most ``buckets`` keys.  The IDF table is
bounded by ``buckets`` rows and is the only side that is broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from latentspark.functions import text as T
from latentspark.operators.factorize import truncated_svd
from latentspark.sources import tables

DEFAULT_BUCKETS = 2000
DEFAULT_SVD_RANK = 5


def hashed_vectors(docs: DataFrame, key: str, text: str,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(key, counts): sparse bucket counts of each row's whitespace tokens.

    Line feeds become spaces, tokens are lower-cased, and null text has no
    tokens; colliding tokens add up in their shared bucket.
    """
    tokens = docs.select(
        key, T.whitespace_tokens(T.flatten_newlines(F.coalesce(F.col(text), F.lit(""))))
        .alias("tokens"))
    hasher = HashingTF(numFeatures=buckets, inputCol="tokens", outputCol="counts")
    return hasher.transform(tokens).select(key, "counts")


def bucket_counts(vectors: DataFrame, key: str, buckets: int) -> DataFrame:
    """Long table (key, bucket, count) of the positive entries of each vector."""
    dense = vector_to_array(F.col("counts"))
    entries = F.filter(F.arrays_zip(F.sequence(F.lit(0), F.lit(buckets - 1)).alias("bucket"),
                                    dense.alias("count")),
                       lambda e: e["count"] > 0)
    return (vectors.select(key, F.explode(entries).alias("e"))
            .select(key, F.col("e.bucket").cast("int").alias("bucket"),
                    F.col("e.count").alias("count")))


def bucket_idf(counts: DataFrame, n_docs: int) -> DataFrame:
    """(bucket, idf) with idf = ln((N + 1) / (df + 1)); at most ``buckets`` rows."""
    return (counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
            .select("bucket", F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
                    .alias("idf")))


def hashed_tfidf_of(docs: DataFrame, key: str, text: str,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(key, bucket, count, idf, tfidf) for every positive bucket of every row.

    The sparse count vectors are persisted (memory, then disk) so the
    document frequencies and the output read them without tokenizing twice.
    """
    vectors = hashed_vectors(docs, key, text, buckets).persist(StorageLevel.MEMORY_AND_DISK)
    n_docs = vectors.count()
    counts = bucket_counts(vectors, key, buckets)
    idf = bucket_idf(counts, n_docs)
    # ``idf`` holds at most ``buckets`` rows: a proven bound for broadcasting.
    return (counts.join(F.broadcast(idf), "bucket")
            .select(key, "bucket", "count", "idf", (F.col("count") * F.col("idf")).alias("tfidf")))


def corpus_bucket_counts(spark: SparkSession, data_dir: str,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    corpus = tables.corpus_files(spark, data_dir)
    return bucket_counts(hashed_vectors(corpus, "file_path", "content", buckets),
                         "file_path", buckets)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the token counts folded into 2000 hash buckets."""
    return corpus_bucket_counts(spark, data_dir)


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF over hash buckets with IDF fitted on the whole corpus."""
    return hashed_tfidf_of(tables.corpus_files(spark, data_dir), "file_path", "content")


def shared_documents_hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed TF-IDF feature rows of the multilingual documents table."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return hashed_tfidf_of(docs, "doc_id", "text")


def hashed_tfidf_svd_of(spark: SparkSession, docs: DataFrame, key: str, text: str,
                        k: int = DEFAULT_SVD_RANK,
                        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Leading singular values of the (documents x buckets) TF-IDF matrix.

    The IDF of each bucket is fitted first; the sparse count vectors are
    then scaled by it in the JVM and handed to the distributed SVD.
    """
    vectors = hashed_vectors(docs, key, text, buckets).persist()
    try:
        n_docs = vectors.count()
        idf_rows = bucket_idf(bucket_counts(vectors, key, buckets), n_docs).collect()
        idf = np.zeros(buckets)
        for row in idf_rows:  # at most ``buckets`` rows
            idf[row["bucket"]] = row["idf"]
        weigher = ElementwiseProduct(scalingVec=Vectors.dense(idf),
                                     inputCol="counts", outputCol="tfidf")
        svd = truncated_svd(weigher.transform(vectors).select("tfidf"), k, n_docs, buckets)
    finally:
        vectors.unpersist()
    pdf = pd.DataFrame({"concept": np.arange(svd.rank, dtype=np.int32),
                        "sigma": svd.sigma.astype(float)})
    return spark.createDataFrame(pdf, "concept int, sigma double")


def hashed_tfidf_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five singular values of the corpus's hashed TF-IDF matrix."""
    return hashed_tfidf_svd_of(spark, tables.corpus_files(spark, data_dir),
                               "file_path", "content")
