"""Reference SQL for the queries whose result can be stated in plain SQL.

Each ``sql/<query>.sql`` file is a standalone DuckDB query over views named
like the input tables (``canvas_events``, ``impact_events``,
``molecule_events``, ``annotations``).  The SQL restates what a query
returns, written independently of the Spark plan (for example, the near
pairs come from a brute-force self-join over all point pairs), and the
test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
