"""Compare a Spark result with the result of its expected-result SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except TypeError:
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, columns=None):
    columns = columns or spark_df.columns
    got = _rows([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"expected-result SQL lacks columns {missing}"
    want = _rows([dict(zip(names, r)) for r in cur.fetchall()], columns)
    assert len(got) == len(want), f"row count {len(got)} != expected {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not all(_close(x, y) for x, y in zip(g, w)):
            raise AssertionError(f"row differs:\n spark {g}\n   ref {w}\n columns {columns}")


def assert_frames_equal(got_df, want_df):
    """Two Spark results hold the same rows, up to order and float rounding."""
    columns = want_df.columns
    got = _rows([r.asDict(recursive=True) for r in got_df.select(*columns).collect()], columns)
    want = _rows([r.asDict(recursive=True) for r in want_df.collect()], columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not all(_close(x, y) for x, y in zip(g, w)):
            raise AssertionError(f"row differs:\n got {g}\nwant {w}\n columns {columns}")
