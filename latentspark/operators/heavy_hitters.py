"""Bounded-memory frequent items (mergeable Misra-Gries summaries).

Each partition folds its items into a summary of at most ``capacity``
counters (pandas counts per Arrow batch, then the Misra-Gries decrement).
The partition summaries are added up by Spark and reduced once more to
``capacity`` counters.  Every estimate undercounts its item by at most
M / (capacity + 1), where M is the total weight; an item missing from the
summary occurs at most that often.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from latentspark.operators.ranking import dense_index


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - capacity - 1)[len(counts) - capacity - 1]
    reduced = counts - cut
    return reduced[reduced > 0]


def frequent_items(df: DataFrame, item: str, capacity: int,
                   weight: str | None = None) -> DataFrame:
    """(item, estimate) for the heavy items of ``df[item]``.

    Null items are ignored.  At most ``capacity`` rows are returned.
    """
    item_type = df.schema[item].dataType
    cols = [F.col(item).alias("item")]
    cols.append((F.col(weight) if weight else F.lit(1)).cast("long").alias("w"))
    source = df.select(*cols).where(F.col("item").isNotNull())
    schema = T.StructType([T.StructField("item", item_type), T.StructField("count", T.LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            if len(batch) == 0:
                continue
            part = batch.groupby("item", sort=False)["w"].sum()
            summary = summary.add(part, fill_value=0).astype("int64")
            summary = _prune(summary, capacity)
        if len(summary):
            yield pd.DataFrame({"item": summary.index.to_numpy(),
                                "count": summary.to_numpy(dtype="int64")})

    merged = (source.mapInPandas(summarize, schema)
              .groupBy("item").agg(F.sum("count").alias("count"))).persist()
    # The (capacity + 1)-th largest merged counter is subtracted from all.
    # The merged table holds up to partitions x capacity rows, so that
    # counter is found with a distributed sort, not by gathering a top list.
    ranked = dense_index(merged.select("count", "item"),
                         [F.col("count").desc(), F.col("item").asc()], "_pos")
    cut_row = ranked.where(F.col("_pos") == capacity).select("count").first()
    cut = cut_row["count"] if cut_row is not None else 0
    return (merged.select("item", (F.col("count") - F.lit(cut)).alias("estimate"))
            .where(F.col("estimate") > 0))
