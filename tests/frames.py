"""Order-insensitive comparison of Spark results with DuckDB or hand-written rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["offer_catalog", "offer_feed", "stores", "members", "profile_updates",
          "offer_sends", "offer_views", "purchase_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return [tuple(norm(r[c], digits) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, digits=6):
    res = con.sql(sql)
    return [tuple(norm(v, digits) for v in row) for row in res.fetchall()], res.columns


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(got, want, label=""):
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{label}: {a} != {b}"


def assert_matches_sql(df, con, sql, digits=6, label=""):
    want, cols = rows_of_duck(con, sql, digits)
    assert list(df.columns) == list(cols), f"{label}: columns {df.columns} != {cols}"
    assert_same_rows(rows_of_spark(df, digits), want, label)
