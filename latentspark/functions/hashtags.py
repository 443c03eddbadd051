"""Hashtag extraction and per-text hashtag counts.

A hashtag is '#' followed by zero or more ASCII letters, digits or
underscores, matched left to right without overlap: case is kept, a bare
'#' counts as the hashtag '#', '##x' gives '#' and '#x', 'a#b' gives '#b',
'#café' gives '#caf', and the full-width '＃' is not a '#'.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

HASHTAG_PATTERN = "#[A-Za-z0-9_]*"

# The same counter as a SQL expression over a parameter named ``text``.
HASHTAG_COUNTS_SQL = (
    "map_from_arrays("
    "array_distinct(regexp_extract_all(text, '#[A-Za-z0-9_]*', 0)), "
    "transform(array_distinct(regexp_extract_all(text, '#[A-Za-z0-9_]*', 0)), "
    "t -> size(filter(regexp_extract_all(text, '#[A-Za-z0-9_]*', 0), x -> x = t))))"
)


def hashtags(text: Column) -> Column:
    """All hashtag matches of a text, in order; null for null text."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 0)


def hashtag_counts(text: Column) -> Column:
    """Map of each distinct hashtag to its match count ({} when none)."""
    tags = hashtags(text)
    distinct = F.array_distinct(tags)
    counts = F.transform(distinct, lambda t: F.size(F.filter(tags, lambda x: x == t)))
    return F.map_from_arrays(distinct, counts)


def register_hashtag_function(spark: SparkSession, name: str = "hashtag_counts") -> str:
    """Register the counter as a temporary SQL function callable by name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) "
              f"RETURNS MAP<STRING, INT> RETURN {HASHTAG_COUNTS_SQL}")
    return name
