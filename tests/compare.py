"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, float) else round(x, 9)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = []
    for r in df.collect():
        data.append(tuple(_norm_value(_py(v)) for v in r))
    return cols, data


def _py(v):
    import datetime

    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v)
    return v


def assert_same(df, root: str, sql: str, rel_tol: float = 0.0) -> int:
    """Assert the multisets of rows agree; returns the row count."""
    cols, got = spark_rows(df)
    expected_frame = duckdb_result(root, sql)
    assert list(expected_frame.columns) == cols, (list(expected_frame.columns), cols)
    want = rows_of(expected_frame)
    assert len(got) == len(want), (len(got), len(want))
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        if rel_tol:
            assert len(g) == len(w)
            for a, b in zip(g, w):
                if isinstance(a, float) and isinstance(b, float):
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12), (g, w)
                else:
                    assert a == b, (g, w)
        else:
            assert g == w, (g, w)
    return len(got)
