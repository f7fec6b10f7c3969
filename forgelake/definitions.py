"""Reference SQL queries that define each job's expected output.

Most jobs have a `.sql` file of the same name next to their module. The query is written in
DuckDB's dialect, reads views named after the input tables, and is not optimized for scale. The
tests compare each job's output with its reference query.

A query declares dependencies on other queries with `-- uses: name` or `-- uses: name AS alias`
lines. An alias may shadow an input table in the queries that follow it.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (\w+)(?: AS (\w+))?$", re.MULTILINE)


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_sql_definition(name: str) -> str:
    """Build a self-contained SELECT statement for `name`, with its dependencies as CTEs."""
    statement = definition_files()[name].read_text(encoding="utf-8")
    ctes = [
        f"{alias or dependency} AS (\n{build_sql_definition(dependency)}\n)"
        for dependency, alias in _USES_PATTERN.findall(statement)
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"
