"""Comparing a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

WAREHOUSE_TABLES = (
    "fact_transline",
    "fact_ph_transline",
    "dim_date",
    "dim_member_hist",
    "mx_members",
    "dim_item",
    "member_targeting",
    "member_targeting_hist",
)


def duckdb_warehouse(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each warehouse table as a view of its Parquet file."""
    con = duckdb.connect()
    for table in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 6)))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same columns and rows; return the row count."""
    got_cols = spark_df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    assert got_cols == want_cols, f"columns {got_cols} != {want_cols}"
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_sort_key)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        assert all(_same(a, b, rel) for a, b in zip(g, w)), f"row {g} != {w}"
    return len(got)
