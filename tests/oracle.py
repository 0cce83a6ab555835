"""Compare a Spark result with a DuckDB statement over the same feed tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, data_dir: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, list):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], float_tol: float = 1e-9) -> None:
    columns = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    assert len(got) == len(expected), (len(got), len(expected))
    idx = [columns.index(k) for k in key]
    sk = lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx))
    g = sorted(rows(got, columns), key=sk)
    e = sorted(rows(expected, columns), key=sk)
    for a, b in zip(g, e):
        for name, x, y in zip(columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (name, a, b)
                else:
                    assert abs(x - y) <= float_tol * max(1.0, abs(y)), (name, a, b)
            else:
                assert x == y, (name, a, b)
