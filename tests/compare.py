"""Helpers to compare a Spark result with a DuckDB result as row multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def duckdb_result(sql: str, data_dir: str, tables=("listings", "listing_events", "listing_files")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else
                                            round(float(v), 6)) for v in row)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y and not (x is None and y is None):
                return False
            continue
        if isinstance(x, (int, float)) and isinstance(y, (int, float)):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def compare(spark_rows, duck_rows, ordered=False):
    """Returns None when equal, else a short description of the difference."""
    a = [tuple(_norm_value(v) for v in r) for r in spark_rows]
    b = [tuple(_norm_value(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not rows_equal(x, y):
            return f"row {i}: {x} != {y}"
    return None
