"""Parsing of zoned date strings like ``Tue Mar 05 08:00:00 PST 2024``.

The weekday is ignored.  A zone is a numeric offset (+0000, -0700, +0530)
or one of a few abbreviations, each read as a fixed offset whatever the
date - so a winter "PDT" is still seven hours behind UTC.  Anything else
gives null.  Parsing is a built-in expression, independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Fixed UTC offsets of the zone abbreviations the feeds use.
ZONE_OFFSETS = {
    "UTC": "+00:00",
    "PST": "-08:00",
    "PDT": "-07:00",
    "EST": "-05:00",
    "EDT": "-04:00",
    "CET": "+01:00",
    "CEST": "+02:00",
}

ZONED_PATTERN = r"^[A-Za-z]+ ([A-Za-z]{3}) (\d{2}) (\d{2}:\d{2}:\d{2}) (\S+) (\d{4})\z"


def zone_offset(zone: Column) -> Column:
    """'+HH:MM' for a numeric or known named zone, else null."""
    numeric = F.when(zone.rlike(r"^[+-]\d{4}\z"),
                     F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
    named = None
    for name, offset in ZONE_OFFSETS.items():
        named = (F.when(zone == name, F.lit(offset)) if named is None
                 else named.when(zone == name, F.lit(offset)))
    return F.coalesce(numeric, named)


def parse_zoned_timestamp(raw: Column) -> Column:
    """The instant written as 'EEE MMM dd HH:mm:ss ZONE yyyy', or null."""
    def part(i):
        return F.regexp_extract(raw, ZONED_PATTERN, i)
    matched = raw.rlike(ZONED_PATTERN)
    offset = zone_offset(part(4))
    text = F.concat_ws(" ", part(2), part(1), part(5), part(3), offset)
    parsed = F.try_to_timestamp(text, F.lit("dd MMM yyyy HH:mm:ss XXX"))
    return F.when(matched & offset.isNotNull(), parsed)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
