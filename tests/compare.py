"""Row-set comparison of a Spark result with a pandas frame, tolerant on doubles."""

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) > 0:
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(frame: pd.DataFrame, columns):
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-12):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and isinstance(a, dt.date) and isinstance(b, dt.date):
        a, b = (a.date() if isinstance(a, dt.datetime) else a), (b.date() if isinstance(b, dt.datetime) else b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key, rel=1e-9):
    """Same columns, same row count and equal rows when both sides are sorted by ``key``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    key = [key] if isinstance(key, str) else list(key)
    cols = list(expected.columns)

    def sort_key(r):
        return tuple((x is None, "" if x is None else str(x)) for x in (r[cols.index(k)] for k in key))

    a = sorted(rows_of(got, cols), key=sort_key)
    b = sorted(rows_of(expected, cols), key=sort_key)
    for ra, rb in zip(a, b, strict=True):
        for c, x, y in zip(cols, ra, rb, strict=True):
            assert _close(x, y, rel=rel), (c, ra, rb)
