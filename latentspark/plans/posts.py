"""Post feed jobs: parse JSON lines, quarantine bad ones, count hashtags.

Lines are parsed with an explicit schema by ``from_json``; a line that is
not a JSON object with an integer ``id`` is quarantined.  Redelivered
lines are folded to the first delivery of each post with ``min_by`` under
a ``groupBy`` (partial aggregation, so a busy account does not load one
task).  Hashtag work explodes each post's hashtag map and aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from latentspark.functions.hashtags import HASHTAG_PATTERN, hashtag_counts, register_hashtag_function
from latentspark.functions.timestamps import parse_zoned_timestamp, utc_date, utc_hour
from latentspark.operators.heavy_hitters import frequent_items
from latentspark.operators.ranking import top_k_per_group
from latentspark.plans import corpus
from latentspark.session import ensure_checkpoint_dir
from latentspark.sources import tables

POST_SCHEMA = (
    "id long, id_str string, created_at string, "
    "user string, lang string, text string, "
    "retweet_count string, _corrupt string"
)
# Only the id decides whether a post is valid: fields of another type than expected are null.
USER_SCHEMA = "id string, screen_name string"
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
               "allowNonNumericNumbers": "false"}
POST_COLUMNS = ["line_no", "received_at", "post_id", "user_id", "screen_name", "lang",
                "text", "created_at", "retweet_count"]


def _parsed(lines: DataFrame) -> DataFrame:
    """Each line's object as ``p``, its user as ``u``, and whether the line holds nothing else."""
    doc = F.from_json("json", POST_SCHEMA, STRICT_JSON | {"columnNameOfCorruptRecord": "_corrupt"})
    # The reader stops after the first object; as an array's only element before a mark,
    # the line must end where its object ends.
    whole = F.from_json(F.concat(F.lit("["), "json", F.lit(",0]")), "array<string>", STRICT_JSON)
    # A row of its own for each parsed line: else every use of its fields would parse it again.
    read = F.explode(F.array(F.struct(doc.alias("p"), (F.size(whole) == 2).alias("whole")))).alias("read")
    return (lines.select("line_no", "received_at", "json", read).select("line_no", "received_at", "json", "read.*")
            .withColumn("u", F.from_json("p.user", USER_SCHEMA, STRICT_JSON)))


def _is_valid(p: str = "p") -> F.Column:
    return (F.col(p).isNotNull() & F.col(f"{p}._corrupt").isNull()
            & F.col(f"{p}.id").isNotNull() & F.ltrim(F.col("json")).startswith("{")
            & F.coalesce("whole", F.lit(False)))


def parse_posts(lines: DataFrame) -> DataFrame:
    """Valid posts, one row per line, with the post time parsed."""
    parsed = _parsed(lines).where(_is_valid())
    return parsed.select(
        "line_no", "received_at",
        F.col("p.id").alias("post_id"),
        F.col("u.id").try_cast("long").alias("user_id"),
        F.col("u.screen_name").alias("screen_name"),
        F.col("p.lang").alias("lang"),
        F.col("p.text").alias("text"),
        parse_zoned_timestamp(F.col("p.created_at")).alias("created_at"),
        F.col("p.retweet_count").try_cast("long").alias("retweet_count"),
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid posts, with their line number."""
    return _parsed(lines).where(~_is_valid()).select("line_no", "received_at", "json")


def first_deliveries(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per post_id: the delivery with the smallest line_no.

    ``columns`` names the fields the caller needs (all by default); only
    those travel through the shuffle and are read from the feed.
    """
    keep = [c for c in (columns or posts.columns) if c not in ("post_id", "line_no")]
    first = posts.groupBy("post_id").agg(
        F.min_by(F.struct("line_no", *keep), "line_no").alias("f"))
    return first.select("post_id", "f.*").select("post_id", "line_no", *keep)


# Fields of a post that the hashtag reports use.
TAG_FIELDS = ["user_id", "created_at", "text"]


def hashtag_maps_of(posts: DataFrame) -> DataFrame:
    return posts.select("line_no", "post_id", hashtag_counts(F.col("text")).alias("hashtags"))


def post_hashtags(posts: DataFrame) -> DataFrame:
    """(post_id, user_id, created_at, hashtag, n) per distinct hashtag of a post."""
    return posts.select("post_id", "user_id", "created_at",
                        F.explode(hashtag_counts(F.col("text"))).alias("hashtag", "n"))


def hashtag_totals_of(posts: DataFrame) -> DataFrame:
    tags = post_hashtags(first_deliveries(posts, TAG_FIELDS))
    return tags.groupBy("hashtag").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("user_id").alias("users"),
        F.min("created_at").alias("first_seen"),
    )


def user_post_counts_of(posts: DataFrame) -> DataFrame:
    firsts = first_deliveries(
        posts, ["user_id", "screen_name", "created_at"]).where(F.col("user_id").isNotNull())
    total = firsts.count()
    per_user = firsts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.max_by("screen_name", "line_no").alias("screen_name"),
        F.min("created_at").alias("first_post_at"),
        F.max("created_at").alias("last_post_at"),
    )
    return per_user.select("user_id", "screen_name", "posts", "first_post_at", "last_post_at",
                           (F.col("posts") / F.lit(float(max(total, 1)))).alias("share"))


def hashtag_users_approx_of(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact post counts and HyperLogLog++ distinct-user estimates per hashtag."""
    tags = post_hashtags(first_deliveries(posts, TAG_FIELDS))
    return tags.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
    )


def top_hashtags_approx_of(posts: DataFrame, k: int = 100,
                           relative_error: float = 0.001) -> DataFrame:
    """Top ``k`` hashtags by occurrences from mergeable frequent-item summaries.

    The summary capacity is chosen so that the undercount of any estimate is
    at most half of ``relative_error`` times the total occurrences.
    """
    tags = post_hashtags(first_deliveries(posts, TAG_FIELDS))
    capacity = max(4 * k, int(math.ceil(2.0 / relative_error)))
    heavy = frequent_items(tags, "hashtag", capacity, weight="n")
    w = Window.orderBy(F.col("estimate").desc(), F.col("item").asc())
    top = heavy.orderBy(F.col("estimate").desc(), F.col("item").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("item").alias("hashtag"),
                      F.col("estimate").cast("double").alias("occurrences_estimate"))


def hashtag_pairs_of(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Pairs of distinct hashtags used together, counted over distinct posts."""
    firsts = first_deliveries(posts, TAG_FIELDS).select(
        "post_id", "user_id",
        F.array_sort(F.map_keys(hashtag_counts(F.col("text")))).alias("tags"))
    with_pairs = firsts.where(F.size("tags") >= 2).select(
        "post_id", "user_id",
        F.explode(F.flatten(F.transform(
            "tags", lambda a, i: F.transform(
                F.slice("tags", i + 2, F.size("tags")),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))).alias("pair"))
    grouped = with_pairs.groupBy("pair.tag_a", "pair.tag_b").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("users"))
    return grouped.where(F.col("posts") >= min_posts)


def hashtag_keywords_of(posts: DataFrame, lemmas: DataFrame, n: int = 10) -> DataFrame:
    """(hashtag, rank, term, tf, df, weight): what the posts of each hashtag are about.

    A hashtag's words are the index terms of all posts that carry it, each post once
    and without its hashtags.  They weigh by count, and less the more hashtags have
    them; ties go to the smaller term.  Words are counted per post before posts meet
    their hashtags.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    first = first_deliveries(posts, ["text"])
    tags = first.select("post_id", F.explode(F.map_keys(hashtag_counts(F.col("text")))).alias("hashtag"))
    text = F.regexp_replace("text", HASHTAG_PATTERN, " ").alias("text")
    words = (corpus.terms_from_text(first.select("post_id", text), lemmas, "post_id")
             .groupBy("post_id", "term").agg(F.count("*").alias("n")))
    counts = tags.join(words, "post_id").groupBy("hashtag", "term").agg(F.sum("n").alias("tf")).checkpoint()
    spread = counts.groupBy("term").agg(F.count("*").alias("df"))
    hashtags = tags.select("hashtag").distinct().count()
    weight = F.col("tf") * F.log(F.lit(hashtags + 1.0) / (F.col("df") + 1))
    return top_k_per_group(counts.join(spread, "term").withColumn("weight", weight), ["hashtag"],
                           [F.round("weight", 9).desc(), F.col("term")], n).select(
        "hashtag", "rank", "term", "tf", "df", "weight")


def hashtag_daily_trend_of(posts: DataFrame) -> DataFrame:
    """Hashtags by UTC day of first deliveries, with the mean of the last seven days.

    Days without the hashtag count as 0 in the mean and give no row.
    """
    firsts = first_deliveries(posts, TAG_FIELDS).where(F.col("created_at").isNotNull())
    daily = (post_hashtags(firsts).groupBy(utc_date(F.col("created_at")).alias("day"), "hashtag")
             .agg(F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("posts")))
    # A hashtag has at most one row a day here, so its window stays small.
    week = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("mean_7d", F.sum("occurrences").over(week) / F.lit(7.0))


def post_arrival_quality_of(lines: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per arrival day: lines, invalid, redelivered, late, untimed, max lag."""
    parsed = _parsed(lines).select(
        "line_no", "received_at", _is_valid().alias("valid"),
        F.col("p.id").alias("post_id"),
        parse_zoned_timestamp(F.col("p.created_at")).alias("created_at"))
    # The first line of each post comes from a grouped minimum (partial per
    # task) joined back on post_id, so a post redelivered very many times
    # is never sorted in one task; AQE splits a hot join key if needed.
    valid = parsed.where("valid")
    first = valid.groupBy("post_id").agg(F.min("line_no").alias("first_line"))
    valid = valid.join(first, "post_id").withColumn(
        "redelivered", F.col("line_no") > F.col("first_line"))
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000)
    valid_daily = valid.groupBy(utc_date(F.col("received_at")).alias("arrival_date")).agg(
        F.count_if("redelivered").alias("redelivered"),
        F.count_if(F.col("created_at").isNotNull() & (lag > late_seconds)).alias("late"),
        F.count_if(F.col("created_at").isNull()).alias("no_time"),
        F.max(F.when(F.col("created_at").isNotNull(), lag.cast("long"))).alias("max_lag_seconds"),
    )
    all_daily = parsed.groupBy(utc_date(F.col("received_at")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("invalid"))
    return (all_daily.join(valid_daily, "arrival_date", "left")
            .select("arrival_date", "lines", "invalid",
                    F.coalesce("redelivered", F.lit(0)).alias("redelivered"),
                    F.coalesce("late", F.lit(0)).alias("late"),
                    F.coalesce("no_time", F.lit(0)).alias("no_time"),
                    "max_lag_seconds"))


def hourly_hashtags_of(posts: DataFrame) -> DataFrame:
    """Per UTC hour of post time and hashtag: occurrences and posts."""
    tags = post_hashtags(first_deliveries(posts, TAG_FIELDS)).where(F.col("created_at").isNotNull())
    return tags.groupBy(utc_hour(F.col("created_at")).alias("hour_start"), "hashtag").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("posts"))


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def post_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_posts(tables.post_lines(spark, data_dir))


def post_hashtag_map(spark, data_dir):
    return hashtag_maps_of(post_parse(spark, data_dir))


def hashtag_sql_function(spark, data_dir):
    """Hashtag maps computed by a registered SQL function over the posts."""
    name = register_hashtag_function(spark)
    view = "latentspark_posts"
    post_parse(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT line_no, {name}(text) AS hashtags FROM {view}")


def post_hashtag_sample_job(spark, data_dir, n: int = 50):
    posts = post_parse(spark, data_dir).orderBy("line_no").limit(n)
    return posts.select("line_no", "text", hashtag_counts(F.col("text")).alias("hashtags"))


def hashtag_totals(spark, data_dir):
    return hashtag_totals_of(post_parse(spark, data_dir))


def hashtag_daily_trend(spark, data_dir):
    return hashtag_daily_trend_of(post_parse(spark, data_dir))


def hashtag_keywords(spark, data_dir):
    """The ten words most characteristic of each hashtag's posts."""
    return hashtag_keywords_of(post_parse(spark, data_dir), tables.lemma_forms(spark, data_dir))


def user_post_counts(spark, data_dir):
    return user_post_counts_of(post_parse(spark, data_dir))


def hashtag_users_approx(spark, data_dir):
    return hashtag_users_approx_of(post_parse(spark, data_dir))


def top_hashtags_approx(spark, data_dir):
    return top_hashtags_approx_of(post_parse(spark, data_dir))


def hashtag_pairs(spark, data_dir):
    return hashtag_pairs_of(post_parse(spark, data_dir))


def post_arrival_quality(spark, data_dir):
    return post_arrival_quality_of(tables.post_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# The same result in SQL over a view named post_lines
# ---------------------------------------------------------------------------

def _zoned_ts_sql(x: str) -> str:
    """SQL expression: the zoned date string ``x`` as a UTC timestamp, or null."""
    pat = r"^[A-Za-z]+ ([A-Za-z]{3}) (\d{2}) (\d{2}:\d{2}:\d{2}) (\S+) (\d{4})$"

    def part(i):
        return f"regexp_extract({x}, '{pat}', {i})"

    zone = part(4)
    offset = (f"CASE WHEN regexp_matches({zone}, '^[+-]\\d{{4}}$') THEN "
              f"(CASE WHEN {zone}[1] = '-' THEN -1 ELSE 1 END) * "
              f"(CAST({zone}[2:3] AS INTEGER) * 60 + CAST({zone}[4:5] AS INTEGER)) "
              f"WHEN {zone} = 'UTC' THEN 0 WHEN {zone} = 'PST' THEN -480 "
              f"WHEN {zone} = 'PDT' THEN -420 WHEN {zone} = 'EST' THEN -300 "
              f"WHEN {zone} = 'EDT' THEN -240 WHEN {zone} = 'CET' THEN 60 "
              f"WHEN {zone} = 'CEST' THEN 120 END")
    local = (f"try_strptime({part(2)} || ' ' || {part(1)} || ' ' || {part(5)} || ' ' "
             f"|| {part(3)}, '%d %b %Y %H:%M:%S')")
    return (f"CASE WHEN {part(1)} <> '' AND ({offset}) IS NOT NULL "
            f"THEN {local} - to_minutes({offset}) END")


# Valid posts, one row per line, and their first deliveries.  A line is a
# post when it is a JSON object with an integer id and its typed fields
# (user, user.id, retweet_count) have the declared types.
_FIRST_POSTS_SQL = r"""
WITH valid AS (
  SELECT line_no, received_at,
         CAST(json_extract(json, '$.id') AS BIGINT) AS post_id,
         CAST(json_extract(json, '$.user.id') AS BIGINT) AS user_id,
         json_extract_string(json, '$.user.screen_name') AS screen_name,
         json_extract_string(json, '$.lang') AS lang,
         json_extract_string(json, '$.text') AS text,
         json_extract_string(json, '$.created_at') AS created_raw,
         CAST(json_extract(json, '$.retweet_count') AS BIGINT) AS retweet_count
  FROM post_lines
  WHERE json_valid(json)
    AND ltrim(json) LIKE '{%'
    AND json_type(json) = 'OBJECT'
    AND json_type(json, '$.id') IN ('BIGINT', 'UBIGINT')
    AND coalesce(json_type(json, '$.user'), 'NULL') IN ('NULL', 'OBJECT')
    AND coalesce(json_type(json, '$.user.id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(json, '$.retweet_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
), firsts AS (
  SELECT *, CREATED_TS AS created_at
  FROM valid QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY line_no) = 1
)
""".replace("CREATED_TS", _zoned_ts_sql("created_raw"))

POST_PARSE_SQL = _FIRST_POSTS_SQL + r"""
SELECT line_no, timezone('UTC', received_at) AS received_at, post_id, user_id,
       screen_name, lang, text, CREATED_TS AS created_at, retweet_count
FROM valid
""".replace("CREATED_TS", _zoned_ts_sql("created_raw"))

HASHTAG_TOTALS_SQL = _FIRST_POSTS_SQL + r"""
, tags AS (
  SELECT post_id, user_id, created_at, tag, count(*) AS n
  FROM (SELECT post_id, user_id, created_at,
               unnest(regexp_extract_all(text, '#[A-Za-z0-9_]*')) AS tag
        FROM firsts WHERE text IS NOT NULL) t
  GROUP BY post_id, user_id, created_at, tag
)
SELECT tag AS hashtag, sum(n) AS occurrences, count(*) AS posts,
       count(DISTINCT user_id) AS users, min(created_at) AS first_seen
FROM tags GROUP BY tag
"""

USER_POST_COUNTS_SQL = _FIRST_POSTS_SQL + r"""
, users AS (SELECT * FROM firsts WHERE user_id IS NOT NULL)
SELECT user_id, arg_max(screen_name, line_no) AS screen_name, count(*) AS posts,
       min(created_at) AS first_post_at, max(created_at) AS last_post_at,
       count(*) / (SELECT count(*) FROM users) AS share
FROM users GROUP BY user_id
"""

# Hashtag pairs over the same posts.
HASHTAG_PAIRS_SQL = r"""
WITH typed AS (
  SELECT line_no, json,
         json_valid(json) AS ok_json
  FROM post_lines
), valid AS (
  SELECT line_no,
         CAST(json_extract(json, '$.id') AS BIGINT) AS post_id,
         CAST(json_extract(json, '$.user.id') AS BIGINT) AS user_id,
         json_extract_string(json, '$.text') AS text
  FROM typed
  WHERE ok_json
    AND ltrim(json) LIKE '{%'
    AND json_type(json) = 'OBJECT'
    AND json_type(json, '$.id') IN ('BIGINT', 'UBIGINT')
    AND coalesce(json_type(json, '$.user'), 'NULL') IN ('NULL', 'OBJECT')
    AND coalesce(json_type(json, '$.user.id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(json, '$.retweet_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
), firsts AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY line_no) = 1
), tags AS (
  SELECT DISTINCT post_id, user_id, unnest(regexp_extract_all(text, '#[A-Za-z0-9_]*')) AS tag
  FROM firsts WHERE text IS NOT NULL
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, count(DISTINCT a.user_id) AS users
FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY a.tag, b.tag
HAVING count(*) >= 2
"""
