"""Post feed jobs against plain-Python versions on built feed lines."""

from __future__ import annotations

import datetime as dt
import json
import re

from latentspark.plans import posts

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 1, tzinfo=UTC)


def post(pid, user, text, created="Wed May 01 10:00:00 +0000 2024", name=None):
    body = {"id": pid, "created_at": created, "text": text, "lang": "en"}
    if user is not None:
        body["user"] = {"id": user, "screen_name": name or f"u{user}"}
    return json.dumps(body)


# Made-up feed lines for the test, including broken and redelivered ones.
LINES = [
    post(1, 10, "#Rain and #rain #rain"),
    post(2, 10, "##x a#b #café # bare", name="first"),
    post(1, 10, "#Rain redelivered later"),                  # redelivery of post 1
    post(3, 11, "no tags here", created="Tue Mar 05 08:00:00 PDT 2024"),
    post(4, None, "#rain #Rain #sun"),
    post(5, 11, "#sun #rain", created="bad date"),
    post(2, 10, "#other text on a later line", name="second"),
    "not json at all",
    "[1, 2, 3]",
    json.dumps({"id": "12", "text": "#str id"}),
    json.dumps({"id": 1.5, "text": "#float id"}),
    json.dumps({"text": "#no id"}),
    post(6, 12, None),
    post(7, 12, "#rain #sun #Rain", name="last"),
]


def table_rows():
    return [(i + 1, T0 + dt.timedelta(minutes=i), s) for i, s in enumerate(LINES)]


def valid_python():
    out = []
    for line_no, _, s in table_rows():
        try:
            p = json.loads(s)
        except ValueError:
            continue
        if isinstance(p, dict) and type(p.get("id")) is int:
            out.append((line_no, p))
    return out


def firsts_python():
    first = {}
    for line_no, p in valid_python():
        if p["id"] not in first or line_no < first[p["id"]][0]:
            first[p["id"]] = (line_no, p)
    return first


def tags(text):
    return re.findall(r"#[A-Za-z0-9_]*", text or "")


def test_parse_keeps_valid_lines(spark, table_dir):
    table_dir("post_lines", table_rows())
    got = sorted((r.line_no, r.post_id) for r in posts.post_parse(spark, table_dir.folder).collect())
    assert got == [(n, p["id"]) for n, p in valid_python()]


def test_hashtag_totals(spark, table_dir):
    table_dir("post_lines", table_rows())
    want = {}
    for _, p in firsts_python().values():
        found = tags(p.get("text"))
        for t in set(found):
            occ, n, users = want.get(t, (0, 0, set()))
            user = (p.get("user") or {}).get("id")
            want[t] = (occ + found.count(t), n + 1, users | ({user} if user is not None else set()))
    got = {r.hashtag: (r.occurrences, r.posts, r.users)
           for r in posts.hashtag_totals(spark, table_dir.folder).collect()}
    assert got == {t: (o, n, len(u)) for t, (o, n, u) in want.items()}
    assert "#caf" in got and "#" in got and "#b" in got
    assert got["#Rain"] != got["#rain"]


def test_user_post_counts(spark, table_dir):
    table_dir("post_lines", table_rows())
    per_user = {}
    for line_no, p in firsts_python().values():
        user = (p.get("user") or {}).get("id")
        if user is not None:
            per_user.setdefault(user, []).append((line_no, p))
    total = sum(len(v) for v in per_user.values())
    got = {r.user_id: (r.posts, r.screen_name, round(r.share, 12))
           for r in posts.user_post_counts(spark, table_dir.folder).collect()}
    want = {u: (len(v), max(v, key=lambda x: x[0])[1]["user"]["screen_name"],
                round(len(v) / total, 12)) for u, v in per_user.items()}
    assert got == want


def test_hashtag_pairs(spark, table_dir):
    table_dir("post_lines", table_rows())
    pairs = {}
    for _, p in firsts_python().values():
        distinct = sorted(set(tags(p.get("text"))))
        user = (p.get("user") or {}).get("id")
        for i in range(len(distinct)):
            for j in range(i + 1, len(distinct)):
                n, users = pairs.get((distinct[i], distinct[j]), (0, set()))
                pairs[(distinct[i], distinct[j])] = (n + 1, users | ({user} - {None}))
    want = {k: (n, len(u)) for k, (n, u) in pairs.items() if n >= 2}
    got = {(r.tag_a, r.tag_b): (r.posts, r.users)
           for r in posts.hashtag_pairs(spark, table_dir.folder).collect()}
    assert got == want and want


def test_hashtag_pairs_against_sql(spark, table_dir, small_dir):
    import duckdb

    table_dir("post_lines", table_rows())
    for folder in (table_dir.folder, small_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW post_lines AS SELECT * FROM "
                    f"read_parquet('{folder}/post_lines.parquet/**/*.parquet', union_by_name=true)"
                    if folder == table_dir.folder else
                    f"CREATE VIEW post_lines AS SELECT * FROM read_parquet('{folder}/post_lines.parquet')")
        want = sorted(con.execute(posts.HASHTAG_PAIRS_SQL).fetchall())
        got = sorted(tuple(r) for r in posts.hashtag_pairs(spark, folder).collect())
        assert got == want


def test_parse_totals_and_user_counts_against_sql(spark, table_dir, small_dir):
    import duckdb

    table_dir("post_lines", table_rows())
    for folder in (table_dir.folder, small_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        source = (f"{folder}/post_lines.parquet/**/*.parquet" if folder == table_dir.folder
                  else f"{folder}/post_lines.parquet")
        con.execute(f"CREATE VIEW post_lines AS SELECT * FROM read_parquet('{source}')")
        for job, sql in [(posts.post_parse, posts.POST_PARSE_SQL),
                         (posts.hashtag_totals, posts.HASHTAG_TOTALS_SQL),
                         (posts.user_post_counts, posts.USER_POST_COUNTS_SQL)]:
            want = sorted((tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()),
                          key=repr)
            got = sorted((tuple(_plain(v) for v in r) for r in job(spark, folder).collect()),
                         key=repr)
            assert got == want


def _plain(v):
    """Floats rounded and instants as naive UTC values, for comparing engines."""
    if isinstance(v, float):
        return round(v, 12)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v


def test_daily_trend_counts_missing_days_as_zero(spark, table_dir):
    lines = [  # made up for the test
        post(1, 1, "#a #a #b", created="Wed May 01 23:30:00 +0000 2024"),
        post(2, 1, "#a", created="Wed May 01 23:30:00 -0100 2024"),   # 2 May in UTC
        post(3, 2, "#a #a #a", created="Wed May 08 10:00:00 +0000 2024"),
        post(3, 2, "#a #late", created="Wed May 08 10:00:00 +0000 2024"),
        post(4, 2, "#a", created="no date"),
    ]
    table_dir("post_lines", [(i + 1, T0, s) for i, s in enumerate(lines)])
    got = {(r.day.isoformat(), r.hashtag): (r.occurrences, r.posts, round(r.mean_7d * 7, 9))
           for r in posts.hashtag_daily_trend(spark, table_dir.folder).collect()}
    assert got == {("2024-05-01", "#a"): (2, 1, 2), ("2024-05-01", "#b"): (1, 1, 1),
                   ("2024-05-02", "#a"): (1, 1, 3), ("2024-05-08", "#a"): (3, 1, 4)}


def test_lines_are_valid_by_their_whole_text(spark):
    """Lines made up for this test: what follows an object, and fields of unexpected types."""
    good = {1: '{"id":1,"user":{"id":5,"screen_name":"a"},"retweet_count":4}',
            2: '{"id":2,"user":"bob"}',
            3: ' {"id":3,"user":{"id":"q","screen_name":"z"},"retweet_count":"many"} '}
    bad = ['{"id":4} tail', '{"id":5}]', '{"id":6}}', '{"id":7},{"id":8}', '[{"id":9}]', "{'id':10}",
           '{"id":11', '{"id":"x"}', '{"id":12,"retweet_count":NaN}', ""]
    rows = list(good.items()) + [(100 + i, line) for i, line in enumerate(bad)]
    lines = spark.createDataFrame([(n, dt.datetime(2024, 1, 1), line) for n, line in rows],
                                  "line_no long, received_at timestamp, json string")
    found = posts.parse_posts(lines).select(
        "line_no", "post_id", "user_id", "screen_name", "retweet_count").collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, 5, "a", 4), (2, 2, None, None, None), (3, 3, None, "z", None)]
    assert posts.quarantined_lines(lines).count() == len(bad)
