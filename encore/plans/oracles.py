"""Reference SQL of the queries, for DuckDB over the raw feed tables registered as views.

Each ``sql/<query>.sql`` holds the final SELECT of one query. Its first line says what it
builds on: ``-- uses: feeds`` reads the feed tables directly, ``-- uses: warehouse`` needs the
warehouse prelude, and anything else needs the normalised-table prelude only. The preludes are
common table expressions written straight from the loading rules, independent of the Spark code.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDES = ("normalised_tables", "warehouse_tables")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement computing query ``name``."""
    body = _read(name)
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- uses: feeds"):
        return body
    prelude = _read("normalised_tables")
    if first.startswith("-- uses: warehouse"):
        prelude += _read("warehouse_tables")
    return prelude + "\n" + body


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in PRELUDES)
