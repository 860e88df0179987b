"""DuckDB SQL reference implementations of the queries, for cross-checking results on small tables.

A SQL file may start with ``-- uses: a, b`` to declare dependencies on other files, which are included as CTEs.
``c as a`` substitutes file ``c`` for ``a``, for example to compare weeks instead of batches.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(
    name: str, file_stem: str, ctes: dict[str, str]
) -> dict[str, str]:
    """Add a file's SQL to ``ctes`` as ``name``, after its dependencies. Names already in ``ctes`` are skipped."""
    if name not in ctes:
        for dependency in (
            entry
            for line in _USES_PATTERN.findall(_load_sql_files()[file_stem])
            for entry in line.split(", ")
        ):
            dependency_stem, _, alias = dependency.partition(" as ")
            _resolve_dependencies(alias or dependency_stem, dependency_stem, ctes)
        ctes[name] = _load_sql_files()[file_stem]
    return ctes


def has_sql_statement(name: str) -> bool:
    """Return whether the named query has a SQL implementation."""
    return name in _load_sql_files()


def statement(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the input tables."""
    cte_clauses = (
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, name, {}).items()
    )
    return "WITH " + ",\n".join(cte_clauses) + f"\nSELECT * FROM {name}"
