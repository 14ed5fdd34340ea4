"""Row comparison between a Spark result and an expected row set."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["trades", "listings", "sensor_readings", "sensors", "purchases", "coffee_orders",
          "member_changes", "employees", "page_views", "loan_applications", "students",
          "raw_records"]


def duck_connection(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x))
                 for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], *, rel=1e-9, abs_=1e-6, limit=5):
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit]}"


def assert_matches_sql(df, con, sql: str, **kw):
    expected = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
    assert_same_rows(rows_of(df), expected, **kw)
