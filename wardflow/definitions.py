"""Reference SQL queries that define the expected output of the jobs.

Each package stores its queries in its `sql` directory, one file per result, in the DuckDB dialect.
They are written for clarity rather than scale, and the tests compare job output against them. A
query references raw tables by name and declares dependencies on other queries in a `-- uses:` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_query_names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_load_sql_files())


def get_reference_sql(name: str) -> str:
    """Return the named query with its dependencies inlined, so it needs only the raw tables."""
    return inline_dependencies(_load_sql_files()[name])


def inline_dependencies(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(query: str) -> dict[str, None]:
    dependencies: dict[str, None] = {}
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            dependencies |= {
                **_resolve_dependencies(_load_sql_files()[name]),
                name: None,
            }
    return dependencies
