"""Jobs over the tables of a data folder, one function (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from latentspark.llm.credentials import secret_spans
from latentspark.llm.decontamination import contaminated_documents
from latentspark.llm.embedding_duplicates import vector_links
from latentspark.llm.lexical_search import ranked_documents
from latentspark.llm.near_duplicates import duplicate_classes
from latentspark.llm.packing import pack_documents
from latentspark.llm.repeated_passages import remove_repeats
from latentspark.llm.surrogates import surrogate_column
from latentspark.llm.token_counts import token_counts
from latentspark.llm.token_shards import token_file_rows
from latentspark.llm.toxicity import toxic_documents


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return pack_documents(_documents(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, as read back from files."""
    return token_file_rows(_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts(_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return duplicate_classes(_documents(spark, data_dir)).drop("text_hash")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, also with other numbers or names."""
    return contaminated_documents(_documents(spark, data_dir),
                                  spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def documents_without_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, with surrogates for personal data."""
    docs = _documents(spark, data_dir)
    return docs.withColumn("text", surrogate_column("text"))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity grade of every document."""
    return toxic_documents(_documents(spark, data_dir),
                           spark.read.parquet(f"{data_dir}/labels.parquet"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors with a cosine of 0.98 or more."""
    return vector_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of passwords, keys and random strings in every document."""
    return secret_spans(_documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of every document after repeated passages are cut."""
    kept = remove_repeats(_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by rare terms."""
    return ranked_documents(_documents(spark, data_dir),
                            spark.read.parquet(f"{data_dir}/benchmark.parquet"))
