"""DuckDB statements of what some jobs compute, used to test them.

Each ``sql/<job>.sql`` file is a query over the clean tables and raw extracts,
registered under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
