"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["search_pages", "price_feed", "delete_requests", "legacy_cd", "legacy_disc", "legacy_track"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def sql_rows(sf_dir: str, sql: str):
    rel = duck(sf_dir).execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def assert_matches_sql(df, sf_dir: str, sql: str, ordered: bool = False):
    cols, got = spark_rows(df)
    want_cols, want = sql_rows(sf_dir, sql)
    assert cols == want_cols
    if ordered:
        assert got == want
    else:
        diff_got = Counter(got) - Counter(want)
        diff_want = Counter(want) - Counter(got)
        assert not diff_got and not diff_want, (list(diff_got.items())[:3], list(diff_want.items())[:3])
