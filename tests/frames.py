"""Comparing Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime

import duckdb
import pandas as pd

TABLES = ("trip_updates", "vehicle_positions", "feed_files", "stop_times", "trips", "routes", "stops",
          "calendar_dates", "route_aliases")


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
        elif df[c].dtype == object:
            nn = df[c].dropna()
            if len(nn) and isinstance(nn.iloc[0], datetime.date):
                df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    got, expected = _normalise(got), _normalise(expected)
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    cols = list(expected.columns)
    g = got.sort_values(cols, na_position="first").reset_index(drop=True)
    e = expected.sort_values(cols, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(g, e, check_dtype=False, check_exact=True)
