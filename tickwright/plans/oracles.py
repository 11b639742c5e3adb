"""SQL statements of what queries return, for the queries whose results SQL can
state; kept beside the operators as ``.sql`` files and used by the tests as an
independent check run by DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


ORACLE_SQL = {name: sql_text(name) for name in available()} if SQL_DIR.exists() else {}
