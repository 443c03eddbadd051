"""Ranking operators: dense global indexes and top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def dense_index(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows 0, 1, 2 ... in ``order`` without a single-task window.

    The rows are range-partitioned by the sort, each partition numbers its
    own rows, and a small table of per-partition counts (one row per
    partition) turns those into global offsets.  ``order`` must be total.
    """
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked from 1.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so each task ships at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= k))
