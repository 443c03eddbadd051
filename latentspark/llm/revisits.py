"""Captures of unchanged pages, resolved to the response that they confirm.

A crawler that gets "not modified" stores a revisit without a body.  Each
revisit is matched with the latest earlier full response of the same canonical
URL.  If their validators agree, it takes over that response's payload and
headers, updated by the headers that such an answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from latentspark.operators.sequence import PART, range_sorted

# Headers of a "not modified" answer that replace the stored ones.
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Without scheme, fragment, default port, leading www. and last slash; host in lower case."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*(.*)$", 1), r"/$", ""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: what it refers to, whether validators agree, merged headers.

    ``captures`` has record_id, url, captured_at, is_revisit, headers (names in
    lower case) and payload_digest.  ``outcome`` is confirmed, unverified (no
    validator on both sides), changed (they differ) or missing (no earlier
    response, also for a null URL or time).  Changed and missing revisits keep
    their own headers and refer to nothing.  Responses of the very same moment
    don't count as earlier; of several at one moment the largest record_id counts.
    """
    full = F.struct("captured_at", "record_id", "payload_digest", "headers")
    rows = captures.select(
        "record_id", "url", "captured_at", "is_revisit", "headers", "payload_digest",
        canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("micros"))
    placed = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    unplaced = rows.where(~placed & F.col("is_revisit"))
    # Parts have about as many captures each, so a page captured very often has several.
    rows = range_sorted(rows.where(placed), ["page"], ["micros"]).withColumn(
        "full", F.when(~F.col("is_revisit"), full))
    inside = (Window.partitionBy("page", PART).orderBy("micros")
              .rangeBetween(Window.unboundedPreceding, -1))
    # Maps can't be compared, so the latest response is taken by its time and id.
    order = F.when(~F.col("is_revisit"), F.struct("micros", "record_id"))
    found = rows.withColumn("recent", F.max_by("full", order).over(inside)).where("is_revisit")
    parts = rows.groupBy("page", PART).agg(F.max_by("full", order).alias("last"))
    before = Window.partitionBy("page").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("page", PART, F.last("last", ignorenulls=True).over(before).alias("past"))
    found = found.join(parts, ["page", PART], "left").withColumn("kept", F.coalesce("recent", "past"))
    found = found.unionByName(unplaced, allowMissingColumns=True)

    own, kept = F.col("headers"), F.col("kept.headers")
    weak = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    same = F.coalesce(weak(own) == weak(kept), own["last-modified"] == kept["last-modified"])
    outcome = (F.when(F.col("kept").isNull(), "missing").when(same, "confirmed")
               .when(~same, "changed").otherwise("unverified"))
    held = F.col("outcome").isin("confirmed", "unverified")
    updates = F.map_filter(F.coalesce(own, F.create_map().cast("map<string,string>")),
                           lambda k, _: k.isin(*UPDATED))
    stored = F.map_filter(F.coalesce(kept, F.create_map().cast("map<string,string>")),
                          lambda k, _: ~F.array_contains(F.map_keys(updates), k))
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.when(held, F.col("kept.record_id")).alias("refers_to"),
        F.when(held, F.col("kept.payload_digest")).alias("payload_digest"),
        F.when(held, F.map_concat(stored, updates)).otherwise(own).alias("headers"))
