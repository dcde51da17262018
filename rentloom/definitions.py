"""Reference SQL definitions of job results, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per job. They favour clarity over
scalability, and the tests compare the Spark jobs against them. A line such as
``-- uses: daily_listings`` declares the other definitions that a file depends on.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_sql_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_load_sql_statements())


def build_sql_definition(name: str) -> str:
    """Build a self-contained query over the input tables for a definition, with its dependencies as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    statements = _load_sql_statements()
    if not dependencies:
        return statements[name]
    ctes = ",\n".join(
        f"{dependency} AS (\n{statements[dependency]})" for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    ordered: list[str] = []
    for line in _load_sql_statements()[name].splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                ordered += _resolve_dependencies(dependency.strip())
    return list(dict.fromkeys([*ordered, name]))
