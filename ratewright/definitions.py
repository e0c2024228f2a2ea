"""Reference SQL definitions of the reports.

In each package, `sql/<report>.sql` defines a report's expected rows in DuckDB SQL, without
optimizing for scale. The tests compare the Spark output against it. A file declares its
dependencies with a `-- uses: a, b` directive; writing `a=c` there substitutes definition c
for a throughout, which is how parameters are overridden.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> dict[str, str]:
    """Add the transitive dependencies of `sql` to `ctes` in topological order."""
    directives = [
        line.removeprefix(USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(USES_DIRECTIVE)
    ]
    for entry in (entry.strip() for line in directives for entry in line.split(",")):
        name, _, override = entry.partition("=")
        if name not in ctes:
            body = _load_sql_files()[override or name]
            _collect_dependencies(body, ctes)[name] = body
    return ctes


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def build_standalone_sql(sql: str) -> str:
    """Build a single query over the source tables, inlining the dependencies of `sql` as CTEs."""
    ctes = {**_collect_dependencies(sql, {}), "result": sql}
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
        + "\nSELECT * FROM result"
    )


def build_report_sql(name: str) -> str:
    """Build a single query that computes the named report from the source tables."""
    return build_standalone_sql(_load_sql_files()[name])
