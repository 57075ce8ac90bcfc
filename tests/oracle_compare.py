"""Comparing a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

from paymart.sources.schemas import RAW_TABLES


def duckdb_over(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{table}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, statement: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(statement)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def assert_same(spark_df, con, statement: str) -> int:
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = rows_of_sql(con, statement)
    assert s_cols == d_cols
    if s_rows != d_rows:
        only_s = [r for r in s_rows if r not in d_rows][:3]
        only_d = [r for r in d_rows if r not in s_rows][:3]
        raise AssertionError(
            f"{len(s_rows)} Spark rows vs {len(d_rows)} DuckDB rows; "
            f"only in Spark: {only_s}; only in DuckDB: {only_d}"
        )
    return len(s_rows)


def assert_same_order(spark_df, con, statement: str) -> None:
    """Rows equal and in the same order (for queries that define their output order)."""
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_rows = [tuple(_norm(v) for v in r) for r in con.execute(statement).fetchall()]
    assert s_rows == d_rows
