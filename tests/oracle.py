"""Compare Spark results with DuckDB running the query's SQL over the same tables."""

from __future__ import annotations

import os
from importlib import resources

import duckdb
import numpy as np
import pandas as pd

TABLES = ["schedule", "boxscore_raw", "box_score", "attack_store", "defend_store", "models", "events",
          "probable_starters"]


def query_sql(name: str) -> str:
    return resources.files("dugout.plans").joinpath("sql", f"{name}.sql").read_text()


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_float_dtype(s):
            s = s.astype("Float64").astype(float)
        out[c] = s
    return out


def assert_same(spark_df, expected: pd.DataFrame, keys=None, rtol=1e-9, atol=1e-9):
    got = _normal(spark_df.toPandas())
    exp = _normal(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    if keys is None:
        keys = list(got.columns)
    sort_cols = []
    for k in keys:
        if pd.api.types.is_float_dtype(got[k]):
            got[f"_s_{k}"] = got[k].round(6)
            exp[f"_s_{k}"] = exp[k].round(6)
            sort_cols.append(f"_s_{k}")
        else:
            sort_cols.append(k)
    got = got.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    for c in expected.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a, b = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            same = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
            assert same.all(), (c, np.flatnonzero(~same)[:5], a[~same][:5], b[~same][:5])
        else:
            diff = ~((a == b) | (a.isna() & b.isna()))
            assert not diff.any(), (c, got[diff].head(), exp[diff].head())
