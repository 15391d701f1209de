"""Compare a Spark result with rows from DuckDB as multisets, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math

REL = 1e-9
ABS = 1e-9


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime) and v.hour == v.minute == v.second == v.microsecond == 0:
        return v.date()
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=REL, abs_tol=ABS)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None, limit_report: int = 5):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ ({columns}); first: {bad[:limit_report]}"
