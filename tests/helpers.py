"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal

import numpy as np
import pandas as pd


def _norm_value(v):
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, float) and np.isnan(v):
        return None
    return v


def normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel=1e-9):
    cols = list(spark_df.columns)
    left = normalize(spark_df.toPandas(), cols)
    right = normalize(duck_df, cols)
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and x is not None and y is not None:
                assert abs(x - y) <= rel * max(1.0, abs(y)), (a, b)
            else:
                assert x == y or (pd.isna(x) and pd.isna(y)) if not isinstance(x, tuple) else x == y, (a, b)
