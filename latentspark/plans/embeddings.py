"""Decomposition and neighbour search over a table of numeric vectors.

The vectors are the rows of a tall matrix M (one row per id, D columns).
Its truncated, uncentred SVD is computed by the distributed row-matrix
solver; only sigma and V (D x k, bounded by the parameters) reach the
Spark driver.  Concept coordinates are a per-batch matrix product with V
inside each task, and the neighbour search is the exact blocked top-k
operator, so no step gathers the rows in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from latentspark.operators.factorize import TruncatedSVD, truncated_svd
from latentspark.operators.similarity import top_k_matches
from latentspark.sources import tables

DEFAULT_RANK = 20
DEFAULT_NEIGHBORS = 10


def common_length(vectors: DataFrame, col: str) -> int | None:
    """Most common length among non-null arrays; ties go to the smaller."""
    row = (vectors.where(F.col(col).isNotNull())
           .groupBy(F.size(col).alias("d")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("d").asc()).first())
    return None if row is None else int(row["d"])


def matrix_rows(vectors: DataFrame, col: str = "embedding") -> tuple[DataFrame, int]:
    """Rows of M: complete vectors of the common length, as double arrays.

    A vector is left out when it is null, holds a null or NaN element, or
    has another length.
    """
    d = common_length(vectors, col)
    if d is None:
        return vectors.where(F.lit(False)).withColumn(col, F.col(col).cast("array<double>")), 0
    values = F.col(col).cast("array<double>")
    complete = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x))
    rows = (vectors.where(F.col(col).isNotNull() & (F.size(col) == d))
            .withColumn(col, values).where(complete))
    return rows, d


def fit_svd(rows: DataFrame, col: str, d: int, k: int = DEFAULT_RANK) -> TruncatedSVD:
    n_rows = rows.count()
    return truncated_svd(rows.select(array_to_vector(col).alias("x")), k, n_rows, d)


def _svd_of(spark: SparkSession, data_dir: str, k: int = DEFAULT_RANK):
    rows, d = matrix_rows(tables.embeddings(spark, data_dir))
    rows = rows.persist()
    return rows, d, fit_svd(rows, "embedding", d, k)


def embedding_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading singular values and sign-fixed right singular vectors."""
    rows, _, svd = _svd_of(spark, data_dir)
    rows.unpersist()
    pdf = pd.DataFrame({"concept": np.arange(svd.rank, dtype=np.int32),
                        "sigma": svd.sigma.astype(float),
                        "v": [list(map(float, svd.v[:, i])) for i in range(svd.rank)]})
    return spark.createDataFrame(pdf, "concept int, sigma double, v array<double>")


def project_rows(rows: DataFrame, key: str, col: str, svd: TruncatedSVD,
                 keep: list[str]) -> DataFrame:
    """Per row: ``us`` = row x V and ``u`` = us / sigma, one matrix product per batch."""
    v = svd.v.astype(float)
    sigma = svd.sigma.astype(float)
    out_cols = [key, *keep]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in rows.select(*out_cols).schema.fields)

    def project(batches):
        for pdf in batches:
            if len(pdf) == 0 or v.shape[1] == 0:
                us = np.zeros((len(pdf), v.shape[1]))
            else:
                us = np.vstack([np.asarray(x, dtype=float) for x in pdf[col]]) @ v
            out = pdf[out_cols].copy()
            out["u"] = list(us / sigma) if sigma.size else [[] for _ in range(len(pdf))]
            out["us"] = list(us)
            yield out

    return rows.select(*out_cols, col).mapInPandas(
        project, f"{schema}, u array<double>, us array<double>")


def embedding_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete vector's coordinates in the leading concepts."""
    rows, _, svd = _svd_of(spark, data_dir)
    return project_rows(rows, "vec_id", "embedding", svd, ["label"])


def neighbors_of(rows: DataFrame, key: str, col: str, n: int = DEFAULT_NEIGHBORS) -> DataFrame:
    """For every non-zero vector, the ``n`` rows of highest cosine, itself included."""
    kind = rows.schema[key].dataType.simpleString()

    def to_unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = np.stack(batch[col])
                length = np.sqrt((found ** 2).sum(axis=1))
                there = length > 0
                yield pd.DataFrame({key: batch[key][there], "unit": list(found[there] / length[there, None])})

    units = tables.spread(rows.select(key, col)).mapInPandas(to_unit, f"{key} {kind}, unit array<double>").persist()
    count = units.count()
    matches = top_k_matches(units, key, "unit", units, key, "unit", n,
                            left_rows=count, right_rows=count,
                            out_left=key, out_right="neighbor_id")
    return matches.select(key, "rank", "neighbor_id",
                          F.least(F.greatest(F.col("score"), F.lit(-1.0)), F.lit(1.0))
                          .alias("score"))


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors by cosine for every vector of the table."""
    rows, _ = matrix_rows(tables.embeddings(spark, data_dir))
    return neighbors_of(rows, "vec_id", "embedding")
