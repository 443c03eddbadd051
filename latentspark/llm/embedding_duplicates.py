"""Near-duplicate vectors by randomly rotated binary codes.

A unit vector is rotated at random and reduced to the signs of its components.
The inner product of a code with another rotated vector, divided by the code's
stored inner product with its own vector, estimates the cosine without bias and
with a known error.  Only pairs whose upper confidence bound reaches the
threshold are computed exactly, in double precision.

The same signs, with those of further rotations, also decide which vectors
meet: runs of bits are buckets, wider ones for larger tables, in as many bands as
keep the chance of missing a pair at the threshold under ``MISS``.  Equal vectors
are one row with a count.  Large buckets are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from latentspark.llm.components import connected_components
from latentspark.session import ensure_checkpoint_dir

LEAST_COSINE = 0.98
MISS = 1e-4
ERRORS = 5.0  # standard errors that a confidence bound spans
BLOCK_ROWS = 1024
TASK_ROWS = 20_000


def rotation(dims: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    rng = np.random.default_rng([dims, number])
    q, r = np.linalg.qr(rng.standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def band_plan(rows: int, least: float) -> tuple[int, int]:
    """(bits a band, bands) for a table of so many distinct vectors."""
    bits = max(8, math.ceil(math.log2(max(rows, 2))))
    agree = (1 - math.acos(least) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-agree))


def unit_rows(packed: pd.Series) -> np.ndarray:
    rows = np.stack([np.frombuffer(v, dtype=np.float64) for v in packed])
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def linked_pairs(unit: np.ndarray, cross: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of cosine ``least`` or more.

    With ``cross`` above 0, only pairs of the first ``cross`` rows with the others.
    """
    dims = unit.shape[1]
    turned = unit @ rotation(dims, 0)
    codes = np.where(turned >= 0, 1.0, -1.0) / math.sqrt(dims)
    own = np.minimum((codes * turned).sum(axis=1), 1.0)
    error = ERRORS * np.sqrt((1 - own ** 2) / own ** 2 / max(dims - 1, 1))
    split = cross or len(unit)
    left, right = slice(0, split), slice(cross, None)
    upper = codes[left] @ turned[right].T / own[left, None] + error[left, None]
    i, j = np.nonzero(upper >= least)
    j = j + cross
    i, j = i[i < j], j[i < j]
    exact = np.concatenate([np.einsum("ij,ij->i", unit[i[k:k + 65536]], unit[j[k:k + 65536]])
                            for k in range(0, len(i), 65536)] or [np.zeros(0)])
    return i[exact >= least], j[exact >= least]


def _local_roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each row the smallest index that links reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def vector_links(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of (vec_id, embedding, label).

    Only vectors of equal labels are compared.  A null label, and a vector that
    is null, zero or has null or non-finite components, link with nothing.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)

    @F.pandas_udf("binary")
    def packed(values: pd.Series) -> pd.Series:
        def pack(v):
            v = None if v is None else np.array(v, dtype=np.float64)
            return (v + 0.0).tobytes() if v is not None and np.isfinite(v).all() and v.any() else None
        return values.map(pack)

    rows = vectors.select(F.col("vec_id").cast("long"), "label",
                          packed("embedding").alias("vector")).checkpoint()
    usable = rows.where("vector is not null and label is not null and vec_id is not null")
    nodes = (usable.groupBy("label", "vector")
             .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint())
    bits, bands = band_plan(nodes.count(), least)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                unit = unit_rows(part["vector"])
                dims = unit.shape[1]
                signs = np.hstack([unit @ rotation(dims, n) >= 0
                                   for n in range(-(-bits * bands // dims))])
                keys = signs[:, :bits * bands].reshape(len(part), bands, bits) @ powers
                for band in range(bands):
                    yield part.assign(dims=dims, band=band, key=keys[:, band],
                                      earlier=list(keys[:, :band]))

    fields = "label {}, vector binary, node long, copies long".format(
        rows.schema["label"].dataType.simpleString())
    bucket = ["label", "dims", "band", "key"]
    dealt = nodes.mapInPandas(deal, f"{fields}, dims int, band int, key long, earlier array<long>")
    sizes = dealt.groupBy(bucket).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS)
    met = (dealt.join(sizes, bucket)
           .withColumn("own", F.pmod(F.xxhash64("node"), blocks))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
           .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
           .withColumn("meeting", F.xxhash64(*bucket, "low", "high")))
    tasks = max(1, -(-sizes.agg(F.sum("size")).first()[0] // TASK_ROWS)
                ) if not sizes.isEmpty() else 1

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in group.groupby(["meeting", *bucket, "low", "high"], sort=False):
            part = part.sort_values(["own", "node"], kind="stable")
            cross = int((part["own"] == part["low"]).sum()) if (part["low"] != part["high"]).any() else 0
            if len(part) < 2 or cross == len(part):
                continue
            i, j = linked_pairs(unit_rows(part["vector"]), cross, least)
            if len(i) and part["band"].iat[0]:
                # A pair that has met in an earlier band is counted there.
                earlier = np.stack(part["earlier"].to_numpy())
                new = np.concatenate([(earlier[i[k:k + 65536]] != earlier[j[k:k + 65536]]).all(axis=1)
                                      for k in range(0, len(i), 65536)])
                i, j = i[new], j[new]
            if len(i):
                copies, node = part["copies"].to_numpy(), part["node"].to_numpy()
                links = (np.bincount(i, copies[j], len(part)) + np.bincount(j, copies[i], len(part)))
                seen = np.flatnonzero(links)
                out.append(pd.DataFrame({
                    "node": node[seen], "links": links[seen].astype(np.int64),
                    "root": node[_local_roots(len(part), i, j)[seen]]}))
        return pd.concat(out) if out else pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")

    found = (met.withColumn("task", F.pmod("meeting", F.lit(tasks)))
             .groupBy("task").applyInPandas(compare, "node long, links long, root long").checkpoint())
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (nodes.join(links, "node", "left").join(classes, "node", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                     .alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    return (rows.join(nodes, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
