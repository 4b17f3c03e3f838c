"""Helpers to compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from stayscope.sources.tables import TABLES


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str, tol: float = 1e-9) -> int:
    """Assert a Spark DataFrame and a DuckDB query give the same multiset of rows.

    Columns are matched by name and order; floats compare with a relative
    tolerance. Returns the number of rows.
    """
    rel = con.sql(sql)
    duck_cols = [c.lower() for c in rel.columns]
    spark_cols = [c.lower() for c in spark_df.columns]
    assert spark_cols == duck_cols, f"columns differ: {spark_cols} vs {duck_cols}"
    mine = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    theirs = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    assert len(mine) == len(theirs), f"row counts differ: {len(mine)} vs {len(theirs)}"
    for a, b in zip(mine, theirs):
        assert _close(a, b, tol), f"rows differ:\n  spark  {a}\n  duckdb {b}"
    return len(mine)
