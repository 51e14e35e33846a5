"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """Nested lists and arrays as plain Python values, floats rounded for comparison."""
    if isinstance(v, np.ma.MaskedArray):
        return _plain(v.tolist())
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _plain(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_plain(x) for x in list(v)]
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (float, np.floating)):
        return round(float(v), 9)
    if isinstance(v, np.integer):
        return int(v)
    return str(v)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            out[c] = pd.to_datetime(col).dt.tz_localize(None).astype("datetime64[us]").astype(str)
        elif col.dtype == object and len(col) and any(isinstance(v, (list, np.ndarray)) for v in col):
            out[c] = col.map(lambda v: None if v is None else repr(_plain(v)))
        elif col.dtype == object:
            out[c] = col.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        elif pd.api.types.is_bool_dtype(col):
            out[c] = col.astype(object).map(lambda v: None if v is None else str(bool(v)))
    return out


def assert_same_rows(spark_df, con, sql: str, rtol: float = 1e-9, atol: float = 1e-7) -> None:
    expected = con.execute(sql).df()
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not len(actual):
        return
    a, e = _normalise(actual), _normalise(expected)
    numeric = [c for c in a.columns if pd.api.types.is_numeric_dtype(a[c]) and pd.api.types.is_numeric_dtype(e[c])]
    others = [c for c in a.columns if c not in numeric]
    keys = others + numeric
    a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in others:
        left = a[c].astype(object).where(a[c].notna(), None)
        right = e[c].astype(object).where(e[c].notna(), None)
        bad = [i for i, (x, y) in enumerate(zip(left, right)) if x != y]
        assert not bad, f"column {c}: first mismatch at {bad[0]}: {left[bad[0]]!r} != {right[bad[0]]!r}"
    for c in numeric:
        x = a[c].astype(float).to_numpy()
        y = e[c].astype(float).to_numpy()
        ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        assert ok.all(), f"column {c}: {int((~ok).sum())} mismatches, first {x[~ok][:3]} vs {y[~ok][:3]}"
