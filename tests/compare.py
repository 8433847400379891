"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("optin_members", "web_hours", "weekly_revenue", "properties", "audiences", "closure_days")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Mismatches between two row lists, compared after sorting; empty when equal."""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} duckdb {len(b)}"]
    out = []
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(close(x, y) for x, y in zip(ra, rb)):
            out.append(f"spark {ra} != duckdb {rb}")
            if len(out) >= limit:
                break
    return out
