"""Comparing a job's result with SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return v.isoformat() + "T00:00:00"
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples, doubles rounded to 6 places and NaN as NULL."""
    rows = [tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def sql_rows(root: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    root = root.removeprefix("file:")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            path = f"{root}/{name}"
            source = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{source}'")
    return normalise(con.execute(sql).df()[columns])


def assert_matches_sql(df, root: str, sql: str) -> None:
    got = normalise(df.toPandas())
    want = sql_rows(root, sql, df.columns)
    assert len(got) == len(want)
    assert got == want
