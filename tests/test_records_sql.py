"""Record jobs equal their SQL versions run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from latentspark.plans import records
from test_records import DATED, LINES

CASES = [
    (records.dated_record_parse, records.DATED_RECORD_PARSE_SQL),
    (records.dated_record_dates, records.DATED_RECORD_DATES_SQL),
    (records.dated_records_distinct, records.DATED_RECORDS_DISTINCT_SQL),
    (records.daily_item_amounts, records.DAILY_ITEM_AMOUNTS_SQL),
]


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(None if v is None else (str(v)[:19] if hasattr(v, "year") else v)
                         for v in r))
    return sorted(out, key=repr)


def _duck(folder, sql, table="dated_records"):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    path = f"{folder}/{table}.parquet"
    source = f"{path}/**/*.parquet" if os.path.isdir(path) else path
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql", CASES)
def test_against_sql_on_built_rows(spark, table_dir, job, sql):
    table_dir("dated_records", DATED)
    got = [tuple(r) for r in job(spark, table_dir.folder).collect()]
    assert _norm(got) == _norm(_duck(table_dir.folder, sql))


@pytest.mark.parametrize("job,sql", CASES)
def test_against_sql_on_small_tables(spark, small_dir, job, sql):
    got = [tuple(r) for r in job(spark, small_dir).collect()]
    assert _norm(got) == _norm(_duck(small_dir, sql))


def test_key_payload_against_sql(spark, table_dir, small_dir):
    table_dir("delimited_lines", [(i + 1, s) for i, s in enumerate(LINES)])
    for folder in (table_dir.folder, small_dir):
        got = [tuple(r) for r in records.delimited_key_payload(spark, folder).collect()]
        want = _duck(folder, records.DELIMITED_KEY_PAYLOAD_SQL, "delimited_lines")
        assert _norm(got) == _norm(want)
