"""Comparing Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.notna().any() and isinstance(s.dropna().iloc[0], dt.date):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _missing(v) -> bool:
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _cell_equal(a, b, rel: float) -> bool:
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6, keys: list[str] | None = None,
                     ignore: list[str] | None = None) -> None:
    """Both sides hold the same multiset of rows (columns compared by name and order).

    ``ignore`` names columns left out, where the result allows any of several tied values.
    """
    got = _normalise(spark_df.toPandas()).drop(columns=ignore or [])
    exp = _normalise(expected).drop(columns=ignore or [])
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    sort_cols = keys or list(got.columns)
    got = got.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    for i in range(len(got)):
        for c in got.columns:
            a, b = got.at[i, c], exp.at[i, c]
            a = None if a is pd.NaT else a
            b = None if b is pd.NaT else b
            assert _cell_equal(a, b, rel), (i, c, a, b)
