"""Compare a Spark result with DuckDB SQL evaluated over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["province_reports", "region_reports", "world_reports", "county_reports",
          "county_populations", "state_reports", "tweets", "tweet_labels"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "tolist"):
        return value.tolist()
    return value


def _rows(records) -> list[tuple]:
    out = []
    for rec in records:
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_matches(spark_df, sql: str, tables_dir: str) -> int:
    """Assert that the Spark result equals the SQL result as a multiset of rows, with the
    same column names. Returns the row count."""
    got = spark_df.collect()
    cur = duck(tables_dir).execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        if not all(_close(a, b) for a, b in zip(rg, rw)):
            raise AssertionError(f"row {i} differs:\n spark  {rg}\n duckdb {rw}")
    return len(g)
