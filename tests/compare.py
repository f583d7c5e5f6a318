"""Order-insensitive comparison of result tables with a float tolerance."""

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["fund_returns", "fund_profile", "factor_returns", "index_prices", "front_loads",
              "rear_loads", "model_forecasts"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return v.date() if hasattr(v, "date") else v
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns) -> list:
    rows = []
    for rec in df[list(columns)].itertuples(index=False):
        rows.append(tuple(_norm(v) for v in rec))
    return sorted(rows, key=_key)


def assert_same(spark_df, expected: pd.DataFrame, rtol=1e-7, atol=1e-9):
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"columns missing from expected: {missing}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} vs {y} in {ra} / {rb}"
                else:
                    assert math.isclose(x, y, rel_tol=rtol, abs_tol=atol), \
                        f"{c}: {x} vs {y} in {ra} / {rb}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
