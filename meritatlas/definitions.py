"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favor clarity over scalability (unpartitioned windows, cross joins, recursion), so they serve as
readable specifications and as test oracles. They live in the ``sql`` directory next to the jobs. A line
``-- uses: a, b`` includes the named queries as CTEs.
"""

from __future__ import annotations

import html.entities
import re
from importlib import resources

_PACKAGES = ("meritatlas.plans", "meritatlas.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Return a job's full query, including its dependencies. It expects views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _text(cte_name)
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    if name == "named_entities":
        rows = (
            f"('&{entity}', {[ord(c) for c in text]})"
            for entity, text in html.entities.html5.items()
        )
        return f"SELECT * FROM (VALUES {', '.join(rows)}) AS entities(entity, codes)\n"
    for package in _PACKAGES:
        file = resources.files(package).joinpath("sql", f"{name}.sql")
        if file.is_file():
            return file.read_text("utf-8")
    raise KeyError(f"No SQL definition of {name}")
