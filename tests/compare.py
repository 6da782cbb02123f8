"""Helpers to compare a Spark result with DuckDB reference SQL or a pandas frame."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("quotes", "watchlists", "feed_lines", "events")


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = df[cols].copy()
    for c in cols:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and pd.api.types.infer_dtype(s, skipna=True) == "date":
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None, dict):
            out[c] = s.map(lambda d: None if d is None else tuple(sorted(d.items())))
    out = out.sort_values(cols, na_position="last", kind="mergesort").reset_index(drop=True)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-9) -> None:
    """Same multiset of rows (columns of ``expected``), floats within a relative tolerance."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normal(actual, cols), _normal(expected, cols)
    for c in cols:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=float_tol, atol=float_tol, equal_nan=True)
            assert ok.all(), f"column {c}: {xv[~ok][:5]} != {yv[~ok][:5]}"
        else:
            xs, ys = x.astype(object).where(x.notna(), None), y.astype(object).where(y.notna(), None)
            bad = [(p, q) for p, q in zip(xs, ys) if p != q]
            assert not bad, f"column {c}: {bad[:5]}"


def spark_frame(df: DataFrame) -> pd.DataFrame:
    return df.toPandas()
