"""Reference implementations of the jobs in plain DuckDB SQL.

The queries live in the ``sql`` directories next to the jobs. They favor clarity over performance,
and the tests compare each job's output with its reference query. A query reads source tables
by name and declares its dependencies on other queries in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def build_sql_query(name: str) -> str:
    """Build the reference query ``name`` with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _read_sql(name)
    queries = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            queries |= _resolve_dependencies(dependency)
    return queries | {name: sql}


def _read_sql(name: str) -> str:
    for package in ("plans", "streaming"):
        path = files("lotline") / package / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL defines {name}")
