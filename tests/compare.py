"""Multiset comparison of query results with a tolerance for float noise."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return tuple(_norm(v) for v in value.tolist())
    if value is pd.NA or value is pd.NaT:
        return None
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _coarse(row):
    return tuple(round(v, 3) if isinstance(v, float) else v for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None):
    """Same rows, in any order; floats equal within 1e-6 (or 1e-9 relative)."""
    columns = columns or list(expected.columns)
    a = sorted(rows_of(actual, columns), key=lambda r: _key(_coarse(r)))
    e = sorted(rows_of(expected, columns), key=lambda r: _key(_coarse(r)))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
