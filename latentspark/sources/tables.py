"""Explicit schemas and readers for the landing tables.

Each table is one Parquet dataset under a data folder.  Reading with an
explicit schema keeps the job independent of schema inference and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import _parse_datatype_string

SCHEMAS = {
    # One row per text file of a document collection.
    "corpus_files": "file_path string, content string, size_bytes long, modified_at timestamp",
    # One row per received line of a JSON-lines post feed.
    "post_lines": "line_no long, received_at timestamp, json string",
    # One row per received XML envelope file of the source feed.
    "feed_envelopes": "file_path string, received_at timestamp, xml string",
    # Keyed-in records with zoned date strings.
    "dated_records": "rec_id long, raw_ts string, item string, amount long, ref string",
    # Lines of a space-delimited text file.
    "delimited_lines": "line_no long, line string",
    # Inflected word form to lemma.
    "lemma_forms": "form string, lemma string",
    # Search inputs for the semantic index.
    "search_probes": "probe_id long, kind string, probe string",
    # Shared multilingual documents.
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    # Shared numeric vectors.
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table as its declared columns and types.

    Columns are selected by name and cast to the declared type, so a file
    that stores, say, an integer label as a double still reads; the select
    keeps column pruning and filter pushdown into the Parquet scan.
    """
    declared = _parse_datatype_string(SCHEMAS[name])
    raw = spark.read.parquet(table_path(data_dir, name))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Names the present files of tables: another one once a file comes, goes or changes."""
    found = []
    for name in names:
        files = spark.read.parquet(table_path(data_dir, name)).select("_metadata").select(
            F.xxhash64("_metadata.file_path", "_metadata.file_size",
                       "_metadata.file_modification_time").alias("file")).distinct()
        total = files.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
        found.append(f"{name}={total}")
    return hashlib.sha256(" ".join([data_dir.rstrip("/"), *found]).encode()).hexdigest()[:16]


def spread(df: DataFrame) -> DataFrame:
    """Spread a table over all cores when its files give fewer splits.

    Text tables are CPU-bound per row (tokenizing, XML and JSON parsing).
    A landing table written as one large file yields a single split, which
    would run every later stage in one task; it is repartitioned round
    robin.  A table that already has at least as many splits as there are
    cores - any table of real size - is returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def corpus_files(spark, data_dir):
    return spread(read_table(spark, data_dir, "corpus_files"))


def post_lines(spark, data_dir):
    return spread(read_table(spark, data_dir, "post_lines"))


def feed_envelopes(spark, data_dir):
    return spread(read_table(spark, data_dir, "feed_envelopes"))


def dated_records(spark, data_dir):
    return read_table(spark, data_dir, "dated_records")


def delimited_lines(spark, data_dir):
    return read_table(spark, data_dir, "delimited_lines")


def lemma_forms(spark, data_dir):
    return read_table(spark, data_dir, "lemma_forms")


def search_probes(spark, data_dir):
    return read_table(spark, data_dir, "search_probes")


def documents(spark, data_dir):
    return spread(read_table(spark, data_dir, "documents"))


def embeddings(spark, data_dir):
    return read_table(spark, data_dir, "embeddings")
