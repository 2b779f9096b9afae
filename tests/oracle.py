"""Comparison of a Spark result with rows from reference SQL."""

from __future__ import annotations

import datetime as dt
import math

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            v = round(v, 6)
        out.append((v is None, str(type(v)), str(v) if v is not None else ""))
    return out


def assert_rows_match(spark_rows, expected_rows, ordered: bool = False, columns=None) -> None:
    """Same rows (floats within a relative 1e-9), in the same order when ``ordered``."""
    got = [tuple(r) for r in spark_rows]
    want = [tuple(r) for r in expected_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            name = columns[j] if columns else j
            assert _close(a, b), f"row {i} column {name}: {a!r} != {b!r}\n got {g}\nwant {w}"
