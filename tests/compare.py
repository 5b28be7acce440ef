"""Helpers to hold a Spark result against a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from seatlens.sources.raw import RAW_TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, location: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*RAW_TABLES, "app_plans", "fx_rates", "dir_status_changes"):
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if type(value) is datetime.date:
        return datetime.datetime(value.year, value.month, value.day)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "item"):
        return _norm(value.item())
    if hasattr(value, "isoformat") and hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v) is True) else v) for v in rec))
    return out


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def _sort_key(row):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row)


def _same(a, e) -> bool:
    if isinstance(a, float) and isinstance(e, float):
        return math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)
    return a == e


def assert_same_rows(spark_df, sql: str, location: str) -> int:
    """Compare as multisets; doubles agree to a relative 1e-9. Returns the row count."""
    expected = rows_of(duckdb_frame(sql, location), spark_df.columns)
    actual = spark_rows(spark_df)
    actual_sorted = sorted(actual, key=_sort_key)
    expected_sorted = sorted(expected, key=_sort_key)
    assert len(actual_sorted) == len(expected_sorted), f"{len(actual_sorted)} rows vs {len(expected_sorted)} expected"
    for a, e in zip(actual_sorted, expected_sorted):
        assert len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e)), f"row differs:\n spark  {a}\n duckdb {e}"
    return len(actual_sorted)
