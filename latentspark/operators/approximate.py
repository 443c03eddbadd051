"""Approximate top-k search with an inverted-file (cluster) index.

The items are clustered with Spark ML's k-means (cosine distance) into
about sqrt(N) lists.  Each query visits only the lists whose centres are
closest to it, and every candidate is then scored exactly, so the returned
scores are true dot products and only recall is traded for speed.  The
centres (lists x dimensions) are the only thing held on the Spark driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from latentspark.functions.vectors import dot
from latentspark.operators.broadcast import broadcast_if_small
from latentspark.operators.ranking import top_k_per_group

SCORE_DECIMALS = 9
VISITED_SHARE = 0.4  # of all lists, at every table size; more lists give more recall


def default_lists(n_items: int) -> int:
    return max(1, int(round(math.sqrt(max(n_items, 1)))))


def ivf_top_k(queries: DataFrame, query_key: str, query_vec: str,
              items: DataFrame, item_key: str, item_vec: str, k: int,
              n_items: int | None = None, lists: int | None = None,
              probes: int | None = None, seed: int = 17) -> DataFrame:
    """For each query, ``k`` items of highest dot product among visited lists.

    Ties: score rounded to 9 decimals descending, then item key ascending.
    Returns (query key, rank, item key, score).
    """
    n_items = items.count() if n_items is None else n_items
    lists = default_lists(n_items) if lists is None else lists
    probes = math.ceil(lists * VISITED_SHARE) if probes is None else min(probes, lists)

    points = items.select(item_key, item_vec, array_to_vector(item_vec).alias("_x"))
    model = KMeans(k=lists, featuresCol="_x", predictionCol="_list", seed=seed,
                   maxIter=25, distanceMeasure="cosine").fit(points)
    centres = np.array([np.asarray(c, dtype=float) for c in model.clusterCenters()])
    norms = np.linalg.norm(centres, axis=1)
    centres = centres / np.where(norms > 0, norms, 1.0)[:, None]
    probes = min(probes, len(centres))
    assigned = model.transform(points).select(item_key, item_vec, "_list")

    key_type = queries.schema[query_key].dataType.simpleString()

    def nearest_lists(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            q = np.vstack([np.asarray(v, dtype=float) for v in pdf[query_vec]])
            order = np.argsort(-(q @ centres.T), axis=1, kind="stable")[:, :probes]
            yield pd.DataFrame({query_key: np.repeat(pdf[query_key].to_numpy(), order.shape[1]),
                                "_list": order.ravel().astype("int32")})

    visits = (queries.select(query_key, query_vec)
              .mapInPandas(nearest_lists, f"{query_key} {key_type}, _list int")
              .join(queries.select(query_key, F.col(query_vec).alias("_q")), query_key))
    visits = broadcast_if_small(visits)
    candidates = assigned.join(visits, "_list").select(
        query_key, item_key, dot(F.col("_q"), F.col(item_vec)).alias("score"))
    ranked = top_k_per_group(
        candidates, [query_key],
        [F.round("score", SCORE_DECIMALS).desc(), F.col(item_key).asc()], k)
    return ranked.select(query_key, "rank", item_key, "score")
