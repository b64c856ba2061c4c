"""Reference SQL definitions for validating the Spark jobs against a second engine.

Each ``sql/<name>.sql`` next to a job defines its result in straightforward, unoptimised DuckDB SQL
over the seven source tables. A ``-- uses:`` line declares its dependencies on other definitions.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    deps = [
        name
        for line in re.findall(r"(?m)^-- uses: (.+)$", sql)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in deps
            for dep in [*_resolve_dependencies(_read_sql(name)), name]
        )
    )


def prepend_definitions(sql: str) -> str:
    """Make a query self-contained by prepending its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_definition_sql(name: str) -> str:
    """Build the self-contained SQL for the named definition."""
    return prepend_definitions(_read_sql(name))
