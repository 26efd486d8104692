"""Reference SQL specifications for the output of reports and jobs.

Each package keeps one DuckDB statement per result in its ``sql`` folder. They are written for
clarity rather than scale, and the tests validate the Spark output against them. A ``-- uses: a, b``
line declares a statement's dependencies: shared rules in ``rules/sql`` or other statements.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib.resources import files

_PACKAGES = ("reports", "plans", "streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql_statements(*packages: str) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for package in packages
        for entry in (files(f"shelflife.{package}") / "sql").iterdir()
    }


def _collect_dependencies(
    statement: str, sql_by_name: Mapping[str, str], dependencies: dict[str, str]
) -> None:
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            if name not in dependencies:
                _collect_dependencies(sql_by_name[name], sql_by_name, dependencies)
                dependencies[name] = sql_by_name[name]


def _inline_dependencies(statement: str, sql_by_name: Mapping[str, str]) -> str:
    dependencies: dict[str, str] = {}
    _collect_dependencies(statement, sql_by_name, dependencies)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def load_specs() -> dict[str, str]:
    """Return all statements by name, ready to run on views named after the exported tables."""
    specs = _read_sql_statements(*_PACKAGES)
    sql_by_name = specs | _read_sql_statements("rules")
    return {
        name: _inline_dependencies(statement, sql_by_name)
        for name, statement in specs.items()
    }
