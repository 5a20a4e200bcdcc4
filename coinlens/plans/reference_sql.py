"""Reference SQL of the queries, one ``<query>.sql`` file beside the code
that computes the query (mostly in this package).

Each file states a query's result at its default parameters over tables
registered under their own names; the test suite runs it in DuckDB and
compares it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_PACKAGE.glob("*/*.sql"))}


def reference_sql(query: str) -> str:
    return _files()[query].read_text()


def available() -> list[str]:
    return sorted(_files())
