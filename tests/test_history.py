"""Version history against a plain window, with one source that holds half of the items."""

from __future__ import annotations

import pytest
from pyspark.sql import Window, functions as F

from latentspark.plans import feed

KEY = ["Source_organizationId", "Source_sourceId"]


@pytest.mark.parametrize("partitions", ["1", "8", "64"])
def test_history_equals_a_window_scan(spark, partitions):
    n = 100_000
    at = F.col("id")
    source = F.when(at % 2 == 0, F.lit(1)).when(at % 97 == 1, None).otherwise(at % 500)
    values = {name: F.lit(None).cast("string") for name in feed.STATE_FIELDS}
    values[feed.STATE_FIELDS[0]] = (F.xxhash64("id") % 3).cast("string")
    parents = spark.range(n).select(
        F.lit(7).cast("long").alias(KEY[0]), source.cast("long").alias(KEY[1]),
        F.timestamp_seconds(F.xxhash64(at) % 50_000 + 1_700_000_000).alias("envelope_time"),
        F.concat(F.lit("f"), at.cast("string")).alias("file_path"), F.lit(0).alias("item_index"),
        F.when(F.xxhash64(at, F.lit(1)) % 5 == 0, "D|!|").otherwise("I|!|").alias("FFAction"),
        *[v.alias(k) for k, v in values.items()], F.lit("p").alias("DataPartition")).checkpoint()
    order = Window.partitionBy(*KEY).orderBy(*feed.ORDER_FIELDS)
    value, inserts = F.col(feed.STATE_FIELDS[0]), F.col("FFAction") == "I|!|"
    same = F.lag(inserts).over(order) & F.lag(value).over(order).eqNullSafe(value)
    expected = parents.where(inserts).count() - parents.withColumn(
        "same", inserts & F.coalesce(same, F.lit(False))).where("same").count()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = feed.source_history_of(parents)
        assert found.count() == expected
        numbered = found.groupBy(*KEY).agg(F.max("version_no").alias("n"), F.count("*").alias("m"))
        assert numbered.where("n <> m").isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
