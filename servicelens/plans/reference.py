"""Reference SQL: what each job computes, stated independently in DuckDB's SQL dialect.

The statements read views named like the source tables.  They serve as the
tests' independent statement of each job's result; the jobs themselves never
run them.  ``request_tables.sql`` holds the shared cleaning steps as common
table expressions; every other file is one job's final query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_SHARED = "request_tables"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _SHARED)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``: shared steps, then its query."""
    shared = (SQL_DIR / f"{_SHARED}.sql").read_text().rstrip()
    body = (SQL_DIR / f"{name}.sql").read_text().lstrip()
    if body[:4].upper() == "WITH":
        # The query's own common table expressions continue the shared list.
        return f"WITH\n{shared},\n{body[4:].lstrip()}"
    return f"WITH\n{shared}\n{body}"
