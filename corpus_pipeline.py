"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, data_dir), works on all that the stage before it
kept and returns the columns of ``docs``; the last returns where each piece of
each document lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from latentspark.llm.decontamination import drop_contaminated_documents
from latentspark.llm.near_duplicates import drop_near_duplicates
from latentspark.llm.packing import pack_documents
from latentspark.llm.surrogates import surrogate_column
from latentspark.llm.toxicity import REJECT_AT, fit_severity, severity_of
from latentspark.session import work_dir

SURROGATE_KEY = "spark.latentspark.surrogateKey"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose expected severity stays under the limit; empty texts stay."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    severity = severity_of(fit_severity(docs, labels))
    return docs.where(severity(F.coalesce("text", F.lit(""))) < REJECT_AT)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return drop_contaminated_documents(docs, benchmark)


def replace_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced under the session's key, or one drawn for this run."""
    key = spark.conf.get(SURROGATE_KEY, None)
    replaced = docs.withColumn("text", surrogate_column("text", key))
    # Surrogates have the length of what they replace, but for addresses of the network.
    return (replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            if "n_chars" in docs.columns else replaced)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("personal data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
