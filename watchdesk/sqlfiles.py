"""Loader for the reference SQL used to cross-check query results on a second engine (DuckDB).

Each package stores its statements in its ``sql`` directory. A ``-- uses: a, b`` directive declares
dependencies on other statements; every other table name refers to a source table.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query over the source tables."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name.strip()
        for line in _USES_DIRECTIVE.findall(sql)
        for name in line.split(",")
    ]
    return [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_read_sql(dep)), dep)
    ]


def _read_sql(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL statement is called {name!r}")
