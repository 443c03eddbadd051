"""Broadcast a join side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Rows above which a lookup side is left to the planner (sort-merge or
# shuffled hash join) instead of being copied to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       known_rows: int | None = None) -> DataFrame:
    """Hint a broadcast for ``df`` when it holds at most ``max_rows`` rows.

    ``known_rows`` skips the count when the caller has a proven bound
    (for example a vocabulary cut to a fixed size).  Beyond the limit the
    frame is returned unchanged and Catalyst/AQE choose a shuffled join.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df
