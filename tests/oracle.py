"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

import candlewick

SQL_DIR = Path(candlewick.__file__).parent / "plans"
TABLES = ("markets", "crawl_settings", "klines", "kline_pages", "csv_lines",
          "tick_messages", "predictions")


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_rows, duck, cols=None, rel=1e-9):
    """Order-insensitive comparison with a relative tolerance on floats."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb, cols)
            else:
                assert x == y, (ra, rb, cols)


def compare_with_sql(df, data_dir: str, name: str, rel=1e-9):
    cols, duck = duck_rows(data_dir, sql_text(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows(df.collect(), duck, df.columns, rel)
