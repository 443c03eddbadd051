"""Ordered scans per key that stay parallel when one key is very large.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  Here the rows are instead range-partitioned on (key, order): the
sampled boundaries include the order columns, so a key holding a large
share of the rows spreads over several consecutive partitions.  Each
partition is scanned in order by a pandas function; what a scan needs from
the partitions before or after it (the previous row, the next row, a
running count) comes from a one-row summary per partition, which the Spark
driver chains in partition order (one row per partition, like the offsets
of a global row number).
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from latentspark.session import ensure_checkpoint_dir

PART = "_part"


def range_sorted(df: DataFrame, key: list[str], order: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by (key, order), tagged with their partition.

    The rows are checkpointed: Spark samples the range boundaries anew in each
    job, and a summary must describe the very partitions that are scanned later.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [*key, *order]
    return (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
            .withColumn(PART, F.spark_partition_id()).checkpoint())


def partition_summaries(sorted_df: DataFrame, summarize: Callable[[pd.DataFrame], dict],
                        schema: str) -> dict[int, dict]:
    """One summary row per non-empty partition, keyed by partition index.

    ``summarize`` maps a partition's rows (in order) to a dict of the
    fields in ``schema``.  The result holds at most one row per partition.
    """
    def per_partition(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        row = summarize(pdf)
        row[PART] = int(pdf[PART].iloc[0])
        yield pd.DataFrame([row])

    rows = sorted_df.mapInPandas(per_partition, f"{schema}, {PART} int").collect()
    return {r[PART]: r.asDict() for r in rows}
