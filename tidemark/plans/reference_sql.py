"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``plans/sql/<name>.sql`` or ``streaming/sql/<name>.sql`` file computes what the job of the same name returns,
written for DuckDB over views named after the input tables. The files are
test oracles: the Spark jobs never run them.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent.parent
SQL_DIRS = [PACKAGE / "plans" / "sql", PACKAGE / "streaming" / "sql"]


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in SQL_DIRS for p in folder.glob("*.sql")}


def reference_sql_names() -> list[str]:
    return sorted(_files())


def reference_sql(name: str) -> str:
    return _files()[name].read_text()
