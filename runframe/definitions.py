"""Reference queries in DuckDB SQL that define each job's expected output from the input tables.

The queries live in a `sql` directory next to the jobs. They favour readability over speed, and the
tests validate the Spark jobs against them. A query can select from any other by its file name, or
inline its text with `{name}`. Names with a leading underscore are shared fragments, not jobs.
"""

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from importlib.resources import files

_PACKAGES = ("runframe.plans", "runframe.streaming")
_INCLUDE_PATTERN = re.compile(r"\{(_\w+)\}")
_TABLE_REF_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")


def sql_definitions() -> dict[str, str]:
    """Map each job that has a SQL definition to a query that depends only on the input tables."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand_includes(match[1]), templates[name]
        )

    queries = {name: expand_includes(name) for name in templates}
    job_names = sorted(name for name in queries if not name.startswith("_"))
    return {name: _build_query_with_ctes(name, queries) for name in job_names}


def _build_query_with_ctes(name: str, queries: Mapping[str, str]) -> str:
    dependencies, unvisited = {}, [name]
    while unvisited:
        current = unvisited.pop()
        dependencies[current] = sorted(
            queries.keys() & _TABLE_REF_PATTERN.findall(queries[current])
        )
        unvisited += [
            source for source in dependencies[current] if source not in dependencies
        ]
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(f"{cte} as materialized (\n{queries[cte]})" for cte in cte_order)
    return f"with {ctes}\nselect * from {name}"
