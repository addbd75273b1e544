"""Compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("reading_lines", "pair_lines", "token_lines", "text_lines", "events")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str):
    cols, rows = duck(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    expected = sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
    got = sorted(spark_rows(df), key=repr)
    assert len(got) == len(expected), (len(got), len(expected))
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, diff[:5]
