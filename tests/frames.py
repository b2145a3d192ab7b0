"""Comparing a Spark result with an expected pandas frame as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from ratingscope.sources.tables import RATINGS_SCHEMA, RATING_UPDATES_SCHEMA


def duckdb_over(data_dir: str, tables=("movies", "ratings", "rating_updates")) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _is_null(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object and s.notna().any() and isinstance(s.dropna().iloc[0], (dt.date, dt.datetime)):
            conv = pd.to_datetime(s)
            df[c] = conv.astype("datetime64[us]").astype("int64").where(conv.notna(), None)
        elif s.dtype == object:
            df[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df


def _sort_key(s: pd.Series) -> pd.Series:
    if s.dtype == object:
        return s.map(lambda v: (0, "") if _is_null(v) else (1, v))
    return s


def frame_difference(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both frames hold the same rows (any order, floats to ``rel``), else what differs."""
    if list(got.columns) != list(expected.columns):
        return f"columns {list(got.columns)} vs {list(expected.columns)}"
    if len(got) != len(expected):
        return f"rows {len(got)} vs {len(expected)}"
    cols = list(got.columns)
    a = _normalise(got).sort_values(cols, key=_sort_key, na_position="first").reset_index(drop=True)
    b = _normalise(expected).sort_values(cols, key=_sort_key, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=rel, atol=rel, equal_nan=True)
            if not ok.all():
                i = int(np.where(~ok)[0][0])
                return f"column {c} row {i}: {xv[i]} vs {yv[i]} ({int((~ok).sum())} differ)"
        else:
            for i, (u, v) in enumerate(zip(x, y)):
                if _is_null(u) and _is_null(v):
                    continue
                if _is_null(u) != _is_null(v) or u != v:
                    return f"column {c} row {i}: {u!r} vs {v!r}"
    return None


def assert_same_rows(got_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    got = got_df.toPandas()
    expected = expected[list(got.columns)] if set(got.columns) <= set(expected.columns) else expected
    diff = frame_difference(got, expected, rel)
    assert diff is None, diff


def make_ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def make_updates(spark, rows):
    return spark.createDataFrame(rows, RATING_UPDATES_SCHEMA)
