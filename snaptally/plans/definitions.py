"""Reference definitions of the reports, as plain DuckDB SQL over the raw tables.

The queries in ``sql/`` are written for clarity, not for speed. They serve as a specification
that the Spark jobs are tested against. A ``-- uses: a, b`` line declares a query's dependencies
on other definitions.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> list[str]:
    """List the names of the relations that have a SQL definition."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_FOLDER.iterdir())


def sql_definition(name: str) -> str:
    """Build a self-contained query for a relation, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = (_SQL_FOLDER / f"{relation}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(relation, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
