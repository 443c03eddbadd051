"""Truncated SVD of a large sparse matrix in few passes over its rows.

Each pass multiplies the matrix and its transpose with a block of vectors, where a
solver for one vector at a time needs hundreds of passes.  The blocks span a Krylov
space; in it, a small symmetric problem on Spark's driver gives the singular values
and right vectors.  Their residuals are known after each pass, and passes go on
until the largest is below ``TOLERANCE``.

The driver holds vectors as long as the matrix has columns, never anything as long
as it has rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from latentspark.operators.factorize import RELATIVE_CUTOFF, TruncatedSVD, fix_signs

BLOCK = 24          # vectors in a pass
TOLERANCE = 1e-10   # of a residual, relative to the squared singular value
CHUNK = 1 << 16     # matrix entries multiplied at a time
TOGETHER = 32       # matrix rows multiplied as one dense block of the columns they use
SLICES = 16         # of a partial product, each added up on its own
ROWS = "at binary, column binary, value binary"


def pack_entries(at: np.ndarray, column: np.ndarray, value: np.ndarray) -> pd.DataFrame:
    """Rows of the matrix for ``truncated_svd``: entries sorted by their row number ``at``."""
    cuts = [0]
    while cuts[-1] < len(at):
        end = min(cuts[-1] + CHUNK, len(at))
        cuts.append(int(np.searchsorted(at, at[end - 1], side="right")))  # a row stays whole
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    return pd.DataFrame({"at": [at[p].astype(np.int64).tobytes() for p in parts],
                         "column": [column[p].astype(np.int32).tobytes() for p in parts],
                         "value": [value[p].astype(np.float64).tobytes() for p in parts]})


def _add_product(total: np.ndarray, x: np.ndarray, at: bytes, column: bytes, value: bytes) -> None:
    """Add the transpose of some rows, times the rows, times ``x``."""
    at, column, value = (np.frombuffer(packed, dtype) for packed, dtype in
                         ((at, np.int64), (column, np.int32), (value, np.float64)))
    row = np.cumsum(np.diff(at, prepend=-1) != 0) - 1
    cuts = np.searchsorted(row, np.arange(0, row.max(initial=-1) + 1 + TOGETHER, TOGETHER))
    place = np.empty(len(x), np.int64)
    for begin, end in zip(cuts, cuts[1:]):
        columns, used = column[begin:end], np.zeros(len(x), bool)
        used[columns] = True
        used = np.flatnonzero(used)
        place[used] = np.arange(len(used))
        block = np.zeros((TOGETHER, len(used)))
        block[row[begin:end] % TOGETHER, place[columns]] = value[begin:end]  # a row has no column twice
        total[used] += block.T @ (block @ x[used])


def gram_product(rows: DataFrame, x: np.ndarray) -> np.ndarray:
    """The transposed matrix times the matrix times ``x``.

    Each task cuts its sum into slices, and each slice is added up over all tasks, so
    the Spark driver gets one result of the size of ``x`` however many tasks there are.
    """
    cuts = np.linspace(0, x.size, SLICES + 1).astype(int)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(x)
        for batch in batches:
            for packed in batch[["at", "column", "value"]].itertuples(index=False):
                _add_product(total, x, *packed)
        flat = total.ravel()
        yield pd.DataFrame({"part": range(SLICES), "total": [flat[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]})

    def add(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part) for part in group["total"])
        return pd.DataFrame({"part": [key[0]], "total": [total.tobytes()]})

    schema = "part int, total binary"
    found = rows.mapInPandas(multiply, schema).groupBy("part").applyInPandas(add, schema).collect()
    parts = {r["part"]: np.frombuffer(r["total"]) for r in found}
    return np.concatenate([parts[i] for i in range(SLICES)]).reshape(x.shape) if parts else np.zeros_like(x)


def _orthonormal(block: np.ndarray, scale: float) -> np.ndarray:
    """An orthonormal basis of the columns, without directions that are round-off."""
    u, s, _ = np.linalg.svd(block, full_matrices=False)
    return u[:, s > 1e-13 * scale]


def truncated_svd(rows: DataFrame, k: int, n_rows: int, n_cols: int,
                  more_rows: Callable[[np.ndarray], np.ndarray] | None = None) -> TruncatedSVD:
    """Top singular values and right vectors of packed ``rows`` (see ``pack_entries``).

    ``rows`` is read once a pass, so it should be checkpointed or cached.  ``k`` is
    clamped to the matrix; values below 1e-6 times the largest are dropped.
    ``more_rows`` is the ``gram_product`` of rows that are known in another form;
    ``n_rows`` counts them too.
    """
    k = min(k, n_rows, n_cols)
    if k <= 0:
        return TruncatedSVD(np.zeros(0), np.zeros((n_cols, 0)), n_rows, n_cols)
    # Each task sends a sum of the block's size, so there are no more tasks than cores.
    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    start = np.random.default_rng(5).standard_normal((n_cols, min(BLOCK, n_cols)))
    block = _orthonormal(start, 1.0)
    basis, small = np.zeros((n_cols, 0)), np.zeros((0, 0))
    while True:
        image = gram_product(rows, block)
        if more_rows is not None:
            image += more_rows(block)
        basis = np.hstack([basis, block])
        seen = basis.T @ image
        # The small matrix is symmetric; its last columns are the new block's.
        size = len(small)
        grown = np.zeros((basis.shape[1],) * 2)
        grown[:size, :size], grown[:, size:], grown[size:, :size] = small, seen, seen[:size].T
        small = grown
        values, vectors = np.linalg.eigh((small + small.T) / 2)
        values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
        rest = image - basis @ seen
        rest -= basis @ (basis.T @ rest)
        residuals = np.linalg.norm(rest @ vectors[size:], axis=0)
        scale = max(values[0], 1e-300)
        wanted = values > (RELATIVE_CUTOFF ** 2) * scale
        next_block = _orthonormal(rest, scale)
        full = basis.shape[1] >= k and (residuals[wanted] <= TOLERANCE * values[wanted]).all()
        if full or not next_block.shape[1] or basis.shape[1] >= n_cols:
            break
        block = next_block - basis @ (basis.T @ next_block)
        block = np.linalg.qr(block)[0]
    sigma = np.sqrt(np.maximum(values, 0))
    keep = (sigma >= RELATIVE_CUTOFF * sigma[0]) & (sigma > 0)
    return TruncatedSVD(sigma[keep], fix_signs(basis @ vectors[:, keep]), n_rows, n_cols)
