"""Reference DuckDB SQL for independently verifying query results.

A file in `sql/` can select from the raw tables and reference the results of other files by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in this package and in `extra_dirs`, keyed by file stem."""
    return {
        file.stem: file
        for directory in (_SQL_DIR, *extra_dirs)
        for file in directory.glob("*.sql")
    }


def build_expected_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained statement for the SQL file `name`, with its dependencies inlined as CTEs."""
    files = find_sql_files(*extra_dirs)
    statements: dict[str, str] = {}

    def add_with_dependencies(stem: str) -> None:
        sql = files[stem].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in files and dependency not in statements:
                add_with_dependencies(dependency)
        statements[stem] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(f"{stem} AS (\n{sql})" for stem, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
