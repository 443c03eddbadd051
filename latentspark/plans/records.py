"""Small ingest jobs: keyed-in dated records and a space-delimited file.

Every step is a built-in expression or a single grouped aggregation, so the
jobs scale with the number of input partitions: parsing is narrow, and the
two aggregations combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from latentspark.functions.timestamps import parse_zoned_timestamp, utc_date
from latentspark.sources import tables

# ---------------------------------------------------------------------------
# Dated records
# ---------------------------------------------------------------------------

RECORD_COLUMNS = ["rec_id", "raw_ts", "item", "amount", "ref"]


def parse_records(records: DataFrame) -> DataFrame:
    """Typed rows: ``raw_ts`` read as an instant, ``ts_valid`` flags a parse."""
    ts = parse_zoned_timestamp(F.col("raw_ts"))
    return records.select(
        "rec_id", ts.alias("ts"), ts.isNotNull().alias("ts_valid"),
        "item", "amount", "ref")


def dated_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated record, repeats kept, with its zoned date string parsed."""
    return parse_records(tables.dated_records(spark, data_dir))


def with_record_date(parsed: DataFrame) -> DataFrame:
    return parsed.select("rec_id", "ts", utc_date(F.col("ts")).alias("record_date"),
                         "item", "amount", "ref")


def dated_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated record with the UTC calendar date of its instant."""
    return with_record_date(dated_record_parse(spark, data_dir))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per fully identical record, nulls equal, with its copy count.

    A plain group-by over all columns: Spark groups nulls together and
    partially aggregates each partition before the shuffle, so a record
    keyed in a million times sends one row per partition, not a million.
    """
    return records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def dated_records_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records keyed in more than once collapsed to one row with ``copies``."""
    return distinct_records(tables.dated_records(spark, data_dir))


def daily_item_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and item: records, amount total and null amounts.

    Works on de-duplicated records; rows whose date does not parse are left
    out.  The sum stays null when every amount of a group is null.
    """
    unique = distinct_records(tables.dated_records(spark, data_dir)).drop("copies")
    dated = with_record_date(parse_records(unique)).where(F.col("record_date").isNotNull())
    return (dated.groupBy("record_date", "item")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("amount").alias("amount_total"),
                 F.count_if(F.col("amount").isNull()).alias("null_amounts")))


# ---------------------------------------------------------------------------
# Space-delimited lines
# ---------------------------------------------------------------------------

# One space-separated field: a quoted run that closes at a quote followed by
# a space or the line end (group "q"), else everything up to the next space.
_FIELD = r'(?:"(.*?)"(?= |\z)|([^ ]*))'
# The first three fields of a line; further fields are not captured.
_THREE_FIELDS = rf"(?s)^{_FIELD}(?: {_FIELD}(?: {_FIELD})?)?"


def _field(line: Column, n: int) -> Column:
    quoted = F.regexp_extract(line, _THREE_FIELDS, 2 * n + 1)
    plain = F.regexp_extract(line, _THREE_FIELDS, 2 * n + 2)
    value = F.concat(quoted, plain)  # at most one of the two is non-empty
    return F.when(value != "", value)


def split_delimited(lines: DataFrame) -> DataFrame:
    """Positional columns ``_c0``-``_c2`` of each non-empty line.

    Mirrors a space-separated reader with no header: empty fields are null,
    fields past the third are dropped, and quoted fields lose their quotes.
    """
    line = F.col("line")
    return (lines.where(line != "")
            .select("line_no", *[_field(line, n).alias(f"_c{n}") for n in range(3)]))


def delimited_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delimited file read into positional text columns."""
    return split_delimited(tables.delimited_lines(spark, data_dir))


# Key: a quoted run up to the next quote, or text up to the first space/tab.
_KEY = r'(?s)^(?:"([^"]*)"|([^ \t]*))'
# The separator run after the key, then the payload.
_KEY_AND_PAYLOAD = _KEY + r'[ \t]*(.*)\z'


def split_key_payload(lines: DataFrame) -> DataFrame:
    """Key, trimmed payload and the payload's ``id`` and ``num`` fields."""
    line = F.col("line")
    key = F.concat(F.regexp_extract(line, _KEY_AND_PAYLOAD, 1),
                   F.regexp_extract(line, _KEY_AND_PAYLOAD, 2))
    rest = F.regexp_replace(F.regexp_extract(line, _KEY_AND_PAYLOAD, 3),
                            r"^[ \t]+|[ \t]+$", "")
    payload = F.when(rest != "", rest)
    record_id = F.when(payload.rlike(r'\bid:\s*"[^"]*"'),
                       F.regexp_extract(payload, r'\bid:\s*"([^"]*)"', 1))
    num_text = F.regexp_extract(payload, r"\bnum:\s*([+-]?\d+)", 1)
    num = F.when(num_text != "", num_text.try_cast("long"))
    return (lines.where(F.regexp_replace(line, r"[ \t]", "") != "")
            .select("line_no", key.alias("key"), payload.alias("payload"),
                    record_id.alias("record_id"), num.alias("num"))
            .withColumn("parsed", F.col("record_id").isNotNull() & F.col("num").isNotNull()))


def delimited_key_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-blank delimited line split into key, payload, id and num."""
    return split_key_payload(tables.delimited_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL over views named after the tables
# ---------------------------------------------------------------------------

def _zoned_ts_sql(source: str) -> str:
    """Rows of ``source`` with ``ts``: the zoned date string as a UTC instant."""
    return _ZONED_TS_TEMPLATE.replace("{source}", source)


# Instant of a zoned date string, as a timestamp in UTC (fixed zone offsets).
_ZONED_TS_TEMPLATE = r"""
  WITH parts AS (
    SELECT *, regexp_extract(raw_ts,
        '^[A-Za-z]+ ([A-Za-z]{3}) (\d{2}) (\d{2}:\d{2}:\d{2}) (\S+) (\d{4})$',
        ['mon', 'day', 'clock', 'zone', 'year']) AS p
    FROM {source}
  ), zoned AS (
    SELECT *, CASE
        WHEN regexp_matches(p.zone, '^[+-]\d{4}$') THEN
          (CASE WHEN p.zone[1] = '-' THEN -1 ELSE 1 END)
          * (CAST(p.zone[2:3] AS INTEGER) * 60 + CAST(p.zone[4:5] AS INTEGER))
        WHEN p.zone = 'UTC' THEN 0 WHEN p.zone = 'PST' THEN -480
        WHEN p.zone = 'PDT' THEN -420 WHEN p.zone = 'EST' THEN -300
        WHEN p.zone = 'EDT' THEN -240 WHEN p.zone = 'CET' THEN 60
        WHEN p.zone = 'CEST' THEN 120 END AS offset_minutes
    FROM parts
  )
  SELECT rec_id, raw_ts, item, amount, ref,
         CASE WHEN p.mon <> '' AND offset_minutes IS NOT NULL THEN
           try_strptime(p.day || ' ' || p.mon || ' ' || p.year || ' ' || p.clock,
                        '%d %b %Y %H:%M:%S') - to_minutes(offset_minutes) END AS ts
  FROM zoned
"""

DATED_RECORD_PARSE_SQL = f"""
SELECT rec_id, ts, ts IS NOT NULL AS ts_valid, item, amount, ref
FROM ({_zoned_ts_sql("dated_records")}) t
"""

DATED_RECORD_DATES_SQL = f"""
SELECT rec_id, ts, CAST(ts AS DATE) AS record_date, item, amount, ref
FROM ({_zoned_ts_sql("dated_records")}) t
"""

DATED_RECORDS_DISTINCT_SQL = """
SELECT rec_id, raw_ts, item, amount, ref, count(*) AS copies
FROM dated_records
GROUP BY rec_id, raw_ts, item, amount, ref
"""

DAILY_ITEM_AMOUNTS_SQL = f"""
WITH dated AS (
  SELECT CAST(ts AS DATE) AS record_date, item, amount
  FROM ({_zoned_ts_sql("(SELECT DISTINCT * FROM dated_records)")}) t
)
SELECT record_date, item, count(*) AS records, sum(amount) AS amount_total,
       count(*) - count(amount) AS null_amounts
FROM dated
WHERE record_date IS NOT NULL
GROUP BY record_date, item
"""

DELIMITED_KEY_PAYLOAD_SQL = r"""
WITH split AS (
  SELECT line_no,
         CASE WHEN regexp_matches(line, '^"[^"]*"')
              THEN regexp_extract(line, '^"([^"]*)"', 1)
              ELSE regexp_extract(line, '^([^ \t]*)', 1) END AS key,
         NULLIF(trim(regexp_extract(line, '^(?:"[^"]*"|[^ \t]*)[ \t]*(.*)$', 1), ' ' || chr(9)),
                '') AS payload
  FROM delimited_lines
  WHERE regexp_replace(line, '[ \t]', '', 'g') <> ''
)
SELECT line_no, key, payload,
       CASE WHEN regexp_matches(payload, '\bid:"[^"]*"')
            THEN regexp_extract(payload, '\bid:"([^"]*)"', 1) END AS record_id,
       TRY_CAST(NULLIF(regexp_extract(payload, '\bnum:\s*([+-]?\d+)', 1), '') AS BIGINT) AS num,
       COALESCE(regexp_matches(payload, '\bid:"[^"]*"')
                AND regexp_extract(payload, '\bnum:\s*([+-]?\d+)', 1) <> '', false) AS parsed
FROM split
"""
