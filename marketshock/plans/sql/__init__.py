"""Reference SQL (DuckDB dialect) stating what each study table holds.

Each ``<name>.sql`` file defines one relation over the raw input tables and
the relations named in its ``-- uses:`` header. ``statement(name)`` returns a
self-contained query: the used relations become common table expressions in
dependency order. The tests run these statements in DuckDB over the same
Parquet files and compare the results with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    first = _body(name).splitlines()[0] if _body(name) else ""
    if not first.startswith("-- uses:"):
        return []
    return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def names() -> list[str]:
    """Names of all relations that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    """A standalone DuckDB query for relation ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
