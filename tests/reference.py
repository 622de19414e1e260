"""Helpers that run reference SQL in DuckDB and compare it with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from hirelens.schemas import TABLE_NAMES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    return v


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def _sort_key(row):
    return tuple((x is None, str(_norm(x, 6))) for x in row)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    """Same rows (as a multiset, or in order) with floats equal to 1e-9 relative."""
    got_rows = [tuple(_norm(x, 17) for x in r) for r in spark_df.collect()]
    want_rows = [tuple(_norm(x, 17) for x in r) for r in con.execute(sql).fetchall()]
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    if not ordered:
        got_rows = sorted(got_rows, key=_sort_key)
        want_rows = sorted(want_rows, key=_sort_key)
    bad = [(g, w) for g, w in zip(got_rows, want_rows) if not _close(g, w)]
    assert not bad, bad[:5]
