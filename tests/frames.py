"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb

TABLES = ("quotes", "quote_lines", "listings", "game_events", "title_sales",
          "title_links", "release_stats", "index_closes")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return out


def same_value(a, b, tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple], tol: float = 1e-9,
                     context: str = "") -> None:
    """Multiset equality of rows, floats within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for ra, re in zip(a, e):
        assert len(ra) == len(re), f"{context}: row width {ra} vs {re}"
        ok = all(same_value(x, y, tol) for x, y in zip(ra, re))
        assert ok, f"{context}: row {ra} != expected {re}"


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
