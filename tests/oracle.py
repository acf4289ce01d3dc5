"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["cust_feed", "cust_feed_v2", "comm_feed", "inbound_files", "book_lines", "documents"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return norm_value(v.tolist())
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm_value(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(norm_value(x) for x in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets with equal column names; else a short description."""
    cols, want = rows_of_duck(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = rows_of_spark(spark_df)
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return None
    extra = list((cg - cw).elements())[:limit]
    missing = list((cw - cg).elements())[:limit]
    return f"rows {len(got)} vs {len(want)}; only in spark {extra}; only in sql {missing}"
