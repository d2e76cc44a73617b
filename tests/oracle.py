"""Compare a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(spark_df, con, sql: str, digits: int = 6, limit: int = 5):
    """Return a short description of the difference, or None when equal."""
    got = rows_of_spark(spark_df, digits)
    want = rows_of_duck(con, sql, digits)
    cols = con.execute(sql).description
    names = [c[0] for c in cols]
    if names != spark_df.columns:
        return f"columns differ: spark {spark_df.columns} duckdb {names}"
    if got == want:
        return None
    gs, ws = set(got), set(want)
    return (f"rows spark={len(got)} duckdb={len(want)}; only spark: {sorted(gs - ws, key=repr)[:limit]}; "
            f"only duckdb: {sorted(ws - gs, key=repr)[:limit]}")
