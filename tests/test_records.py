"""Dated records and delimited lines against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import re

from latentspark.plans import records

UTC = dt.timezone.utc
ZONES = {"UTC": 0, "PST": -8 * 60, "PDT": -7 * 60, "EST": -5 * 60, "EDT": -4 * 60,
         "CET": 60, "CEST": 120}

DATED = [
    (1, "Mon Sep 16 12:44:25 PDT 2024", "pm1", 5, "r1"),
    (1, "Mon Sep 16 12:44:25 PDT 2024", "pm1", 5, "r1"),      # keyed in twice
    (2, "Wed Nov 20 23:30:00 -0700 2024", "pm1", None, "r2"),  # next UTC day
    (3, None, "pm2", 3, None),
    (4, "", "pm2", 4, "r4"),
    (5, "Fri Jan 05 10:00:00 XYZ 2024", "pm2", 1, "r5"),      # unknown zone
    (6, "Fri Mar 05 08:00:00 +0530 2024", None, -7, "r6"),    # wrong weekday, null item
    (7, "Thu Feb 30 10:00:00 UTC 2024", "pm3", 2, "r7"),      # no such day
    (8, "Sat Dec 31 23:59:59 CEST 2024", "pm3", None, None),
    (9, "Tue Mar 05 08:00:00 EST 2024 extra", "pm3", 1, "r9"),
    (10, "Tue Mar 05 08:00:00 +0000 2024", "pm1", 6, "r10"),
    (10, "Tue Mar 05 08:00:00 UTC 2024", "pm1", 6, "r10"),    # same instant, other text
    (11, "Tue Mar 05 09:00:00 UTC 2024", "PM1", 2, "r11"),    # item codes are exact
]


def parse_python(raw):
    if raw is None:
        return None
    parts = raw.split(" ")
    if len(parts) != 6 or not parts[0].isalpha():
        return None
    _, mon, day, clock, zone, year = parts
    if re.fullmatch(r"[+-]\d{4}", zone):
        minutes = int(zone[1:3]) * 60 + int(zone[3:5])
        minutes = -minutes if zone[0] == "-" else minutes
    elif zone in ZONES:
        minutes = ZONES[zone]
    else:
        return None
    try:
        local = dt.datetime.strptime(f"{day} {mon} {year} {clock}", "%d %b %Y %H:%M:%S")
    except ValueError:
        return None
    return (local - dt.timedelta(minutes=minutes)).replace(tzinfo=UTC)


def test_parse_keeps_every_row(spark, table_dir):
    table_dir("dated_records", DATED)
    # Collected timestamps are naive values in the session zone, UTC here.
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    out = records.dated_record_parse(spark, table_dir.folder).collect()
    got = sorted((r.rec_id, r.ts.replace(tzinfo=UTC) if r.ts else None, r.ts_valid,
                  r.item, r.amount, r.ref) for r in out)
    want = sorted((rid, parse_python(raw), parse_python(raw) is not None, item, amount, ref)
                  for rid, raw, item, amount, ref in DATED)
    assert got == want


def test_dates_do_not_depend_on_session_zone(spark, table_dir):
    table_dir("dated_records", DATED)
    want = {}
    for rid, raw, *_ in DATED:
        ts = parse_python(raw)
        want.setdefault(rid, set()).add(None if ts is None else ts.date())
    for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = {}
            for r in records.dated_record_dates(spark, table_dir.folder).collect():
                got.setdefault(r.rec_id, set()).add(r.record_date)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == want
    assert want[2] == {dt.date(2024, 11, 21)}


def test_distinct_counts_copies_with_nulls_equal(spark, table_dir):
    rows = DATED + [(3, None, "pm2", 3, None)]
    table_dir("dated_records", rows)
    got = {tuple(r[:5]): r.copies for r in
           records.dated_records_distinct(spark, table_dir.folder).collect()}
    want = {}
    for r in rows:
        want[r] = want.get(r, 0) + 1
    assert got == want


def test_daily_item_amounts(spark, table_dir):
    table_dir("dated_records", DATED)
    want = {}
    for rid, raw, item, amount, ref in set(DATED):
        ts = parse_python(raw)
        if ts is None:
            continue
        key = (ts.date(), item)
        recs, total, nulls = want.get(key, (0, None, 0))
        if amount is None:
            nulls += 1
        else:
            total = amount if total is None else total + amount
        want[key] = (recs + 1, total, nulls)
    got = {(r.record_date, r.item): (r.records, r.amount_total, r.null_amounts)
           for r in records.daily_item_amounts(spark, table_dir.folder).collect()}
    assert got == want
    assert got[(dt.date(2024, 3, 5), "pm1")] == (2, 12, 0)


LINES = [
    "a b c d",
    "",
    "x  y",
    '"q r" s',
    " lead",
    "tab\there z",
    '"unclosed x',
    '"a"b c',
    "   ",
    'k {id:"v w", num:12}',
    '"quoted key" \t {id:"abc", num:-3, tag:"t"}',
    "onlykey",
    "key2 \t ",
    "k3 {num:7}",
    '"" empty',
    "\t",
]


def split_python(line):
    """Fields of a line split at single spaces, honouring quoted fields."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            close = -1
            while True:
                j = line.find('"', j)
                if j < 0:
                    break
                if j + 1 == n or line[j + 1] == " ":
                    close = j
                    break
                j += 1
            if close >= 0:
                fields.append(line[i + 1:close])
                i = close + 1
            else:
                end = line.find(" ", i)
                end = n if end < 0 else end
                fields.append(line[i:end])
                i = end
        else:
            end = line.find(" ", i)
            end = n if end < 0 else end
            fields.append(line[i:end])
            i = end
        if i >= n:
            return fields
        i += 1  # the separating space
        if i == n:
            fields.append("")
            return fields


def test_delimited_fields(spark, table_dir):
    table_dir("delimited_lines", [(i + 1, s) for i, s in enumerate(LINES)])
    got = {r.line_no: (r._c0, r._c1, r._c2)
           for r in records.delimited_line_fields(spark, table_dir.folder).collect()}
    want = {}
    for i, s in enumerate(LINES):
        if s == "":
            continue
        f = (split_python(s) + [None, None, None])[:3]
        want[i + 1] = tuple(x if x else None for x in f)
    assert got == want
    assert got[4] == ("q r", "s", None)
    assert got[8] == ('"a"b', "c", None)


def key_payload_python(line):
    if line.strip(" \t") == "":
        return None
    m = re.match(r'"([^"]*)"', line)
    if m:
        key, rest = m.group(1), line[m.end():]
    else:
        cut = re.search(r"[ \t]", line)
        key, rest = (line, "") if cut is None else (line[:cut.start()], line[cut.start():])
    payload = rest.strip(" \t") or None
    rid = num = None
    if payload is not None:
        m = re.search(r'\bid:"([^"]*)"', payload)
        rid = m.group(1) if m else None
        m = re.search(r"\bnum:\s*([+-]?\d+)", payload)
        num = int(m.group(1)) if m else None
    return key, payload, rid, num, rid is not None and num is not None


def test_key_payload(spark, table_dir):
    table_dir("delimited_lines", [(i + 1, s) for i, s in enumerate(LINES)])
    got = {r.line_no: (r.key, r.payload, r.record_id, r.num, r.parsed)
           for r in records.delimited_key_payload(spark, table_dir.folder).collect()}
    want = {i + 1: key_payload_python(s) for i, s in enumerate(LINES)
            if key_payload_python(s) is not None}
    assert got == want
    assert got[11] == ("quoted key", '{id:"abc", num:-3, tag:"t"}', "abc", -3, True)
    assert got[12] == ("onlykey", None, None, None, False)


def test_quotes_go_whatever_characters_they_hold(spark):
    lines = spark.createDataFrame([(1, 'k "a\rb" c'), (2, '"x y"\u0085 z'), (3, 'k "a b"')],
                                  "line_no long, line string")
    found = [tuple(r)[1:] for r in records.split_delimited(lines).orderBy("line_no").collect()]
    assert found == [("k", "a\rb", "c"), ('"x', 'y"\u0085', "z"), ("k", "a b", None)]
