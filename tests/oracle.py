"""Compare a Spark result with DuckDB SQL over the same Parquet feeds."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

FEEDS = ("meter_readings", "device_power", "station_weather", "load_records",
         "forecast_requests", "request_log", "holiday_dates")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    a_null = a is None or a is pd.NaT
    b_null = b is None or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _records(pdf: pd.DataFrame, cols) -> list[tuple]:
    pdf = pdf[list(cols)].astype(object)
    pdf = pdf.where(pd.notna(pdf) | pdf.map(lambda v: isinstance(v, float) and math.isnan(v)), None)
    return [tuple(r) for r in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_matches(spark_df, folder: str, sql: str, key=None, rel=1e-9, abs_=1e-6):
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    got = spark_df.toPandas()
    # Integer columns with NULLs arrive as float NaN; NaN cannot occur in them.
    for f in spark_df.schema.fields:
        if f.dataType.typeName() in ("integer", "long", "short", "byte"):
            got[f.name] = got[f.name].astype(object).where(got[f.name].notna(), None)
    want = duck(folder, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    key = list(key or cols)
    g = sorted(_records(got, key + [c for c in cols if c not in key]), key=_sort_key)
    w = sorted(_records(want, key + [c for c in cols if c not in key]), key=_sort_key)
    assert len(g) == len(w), (len(g), len(w))
    for rg, rw in zip(g, w):
        assert all(_same(x, y, rel, abs_) for x, y in zip(rg, rw)), (rg, rw)
