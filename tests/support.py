"""Helpers shared by the tests: DuckDB views and tolerant result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_NAMES = ("business", "review", "users", "checkin", "tip")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the five raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in RAW_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    """Equal as multisets, floats within 1e-9 relative."""
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: _key(tuple(_norm(x) for x in r)))
    e = sorted(expected, key=lambda r: _key(tuple(_norm(x) for x in r)))
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{context}: row width {len(x)} != {len(y)}"
        for j, (p, q) in enumerate(zip(x, y)):
            assert _close(p, q), f"{context}: row {i} column {j}: {p!r} != {q!r}\n{x}\n{y}"
