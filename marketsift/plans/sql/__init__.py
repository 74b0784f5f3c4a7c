"""Simple DuckDB SQL reference implementations that tests use to verify query results.

A file may select from the input tables and from dependencies declared in its ``-- uses:`` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            sql_by_name |= _load_sql_with_dependencies(dependency)
    return sql_by_name | {name: sql}


def build_statement(name: str) -> str:
    """Build a single SQL statement over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
