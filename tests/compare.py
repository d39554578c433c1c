"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    cols = ", ".join(f'"{c}"' for c in columns)
    rel = con.sql(f"SELECT {cols} FROM ({sql})")
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def assert_same_rows(spark_df, con, sql: str, label: str = ""):
    cols = spark_df.columns
    got = sorted(rows_of_spark(spark_df), key=_key)
    want = sorted(rows_of_duck(con, sql, cols), key=_key)
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"{label}: row {i} differs:\n got  {str(a)[:400]}\n want {str(b)[:400]}"
