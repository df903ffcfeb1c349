"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0, ""))
        elif isinstance(v, bool):
            out.append((1, int(v), ""))
        elif isinstance(v, int):
            out.append((1, v, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}"), ""))
        else:
            out.append((2, 0, repr(v)))
    return tuple(out)


def assert_same_rows(actual, expected, tol: float = 1e-9) -> None:
    """A Spark DataFrame and a DuckDB relation hold the same rows (any order), floats within ``tol``."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    a = sorted((tuple(_norm(v) for v in r) for r in actual.collect()), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.fetchall()), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert all(_close(p, q, tol) for p, q in zip(x, y)), f"{x} != {y}"
