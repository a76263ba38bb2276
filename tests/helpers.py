"""Comparison of Spark results with expected frames."""

from __future__ import annotations

import datetime
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, datetime.date):
        return pd.Timestamp(v).to_datetime64().astype("datetime64[us]")
    if isinstance(v, np.datetime64):
        if np.isnat(v):
            return None
        return v.astype("datetime64[us]")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, (np.integer, np.floating, np.bool_)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def frame_rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, cols, rel=1e-9, abs_tol=1e-9):
    """Row multisets equal; floats compared within tolerance."""
    a = sorted(frame_rows(actual, cols), key=_key)
    e = sorted(frame_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {ra} vs {re_}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"{c}: {ra} vs {re_}"
            else:
                assert x == y, f"{c}: {ra} vs {re_}"


def spark_pdf(df):
    """Spark rows as pandas with timestamps as naive UTC."""
    return df.toPandas()
