"""Compare a Spark DataFrame with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["feed_log", "snapshot_docs", "daily_counts", "feed_daily_counts", "opening_balances", "result_log"]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Assert the DataFrame holds the same rows as the SQL (as a multiset)."""
    cols, expected = duck_rows(sql, tables_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:5]
    return len(got)


def assert_same_frames(got, want) -> int:
    """Assert two DataFrames hold the same rows, doubles compared with tolerance."""
    got_rows = sorted((tuple(_norm(x) for x in r) for r in got.select(want.columns).collect()), key=_key)
    want_rows = sorted((tuple(_norm(x) for x in r) for r in want.collect()), key=_key)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    bad = [(g, w) for g, w in zip(got_rows, want_rows) if not _close(g, w)]
    assert not bad, bad[:5]
    return len(got_rows)
