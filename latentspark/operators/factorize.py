"""Truncated, uncentred SVD of a distributed row matrix.

MLlib's ``RowMatrix.computeSVD`` does the work: for a wide matrix it runs
ARPACK with distributed matrix-vector products (only n-vectors reach the
Spark driver per step); for a narrow one it forms the n x n Gram matrix
with a tree aggregate.  Only the singular values and the right singular
vectors V (n x k, bounded by the parameters, never by the number of rows)
come back; left factors are computed as keyed tables by the callers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame

# Relative cut for singular values: smaller ones are numerical zeros.
RELATIVE_CUTOFF = 1e-6


@dataclass
class TruncatedSVD:
    sigma: np.ndarray      # r singular values, descending
    v: np.ndarray          # n x r right singular vectors, sign-fixed
    n_rows: int
    n_cols: int

    @property
    def rank(self) -> int:
        return int(self.sigma.shape[0])


def fix_signs(v: np.ndarray) -> np.ndarray:
    """Flip each column so its entry of largest magnitude is positive.

    Ties go to the lowest row index (``argmax`` returns the first maximum).
    """
    if v.size == 0:
        return v
    idx = np.argmax(np.abs(v), axis=0)
    signs = np.sign(v[idx, np.arange(v.shape[1])])
    signs[signs == 0] = 1.0
    return v * signs


def _cache_java_rows(matrix: RowMatrix, jvm):
    """Cache the matrix's JVM row set as deserialized vectors, when reachable.

    The solver runs one Spark job per matrix-vector product; reading cached
    vectors instead of converting cached DataFrame rows on every step
    halves its time.  PySpark exposes no public handle on the JVM rows, so
    this goes through the wrapper's model and simply skips caching if that
    is unavailable.  Returns the cached row set, or None.
    """
    try:
        java_rows = matrix._java_matrix_wrapper._java_model.rows()
        java_rows.persist(jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK())
    except Exception:
        return None
    return java_rows


def truncated_svd(vectors: DataFrame, k: int, n_rows: int, n_cols: int,
                  cutoff: float = RELATIVE_CUTOFF) -> TruncatedSVD:
    """Top singular values and right vectors of the rows in ``vectors``.

    ``vectors`` has one ML vector column.  ``k`` is clamped to
    ``min(k, n_rows, n_cols)``; values below ``cutoff`` times the largest
    are dropped, so the returned rank may be smaller than ``k``.
    """
    k_eff = int(min(k, n_rows, n_cols))
    if k_eff <= 0:
        return TruncatedSVD(np.zeros(0), np.zeros((n_cols, 0)), n_rows, n_cols)
    col = vectors.columns[0]
    mllib_rows = MLUtils.convertVectorColumnsFromML(vectors, col).select(col)
    matrix = RowMatrix(mllib_rows, numRows=n_rows, numCols=n_cols)
    java_rows = _cache_java_rows(matrix, vectors.sparkSession.sparkContext._jvm)
    cached = None
    if java_rows is None:
        # Without the JVM handle, cache the DataFrame rows instead.
        cached = mllib_rows.persist(StorageLevel.MEMORY_AND_DISK)
        matrix = RowMatrix(cached, numRows=n_rows, numCols=n_cols)
    try:
        # ARPACK needs k < n; at k == n (tiny inputs) MLlib's dense solver applies.
        svd = matrix.computeSVD(k_eff, computeU=False, rCond=1e-12)
    finally:
        if java_rows is not None:
            java_rows.unpersist(False)
        if cached is not None:
            cached.unpersist()
    sigma = np.asarray(svd.s.toArray(), dtype=float)
    v = np.asarray(svd.V.toArray(), dtype=float).reshape(n_cols, -1)
    if sigma.size:
        keep = sigma >= cutoff * sigma[0]
        sigma, v = sigma[keep], v[:, keep]
    return TruncatedSVD(sigma, fix_signs(v), n_rows, n_cols)
