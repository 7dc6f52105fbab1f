"""Helpers for comparing a Spark result with the same query in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("ratings", "movie_lines", "rating_feed")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck(data_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if hasattr(v, "isoformat"):
        return (3, str(pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)))
    return (4, str(v))


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NA or x is pd.NaT) else x) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql_df: pd.DataFrame, ordered: bool = False) -> None:
    """Same columns and the same rows (as a bag, or in order) up to 1e-9."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(sql_df.columns), (list(got.columns), list(sql_df.columns))
    cols = list(got.columns)
    if ordered:
        a = [tuple(_norm(x) for x in r) for r in got[cols].itertuples(index=False, name=None)]
        b = [tuple(_norm(x) for x in r) for r in sql_df[cols].itertuples(index=False, name=None)]
    else:
        a, b = rows_of(got, cols), rows_of(sql_df, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return x == y
