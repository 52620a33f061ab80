"""Reference definitions, in plain DuckDB SQL, for the jobs with exact results.

Each definition is stored next to its job as `<name>.sql`. It favors obvious correctness over speed,
and the tests check the job against it. It references source tables and other definitions by name.
"""

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def list_definition_names() -> set[str]:
    """Return the names of the jobs and shared terms that have a SQL definition."""
    return set(_texts())


def build_definition_sql(name: str) -> str:
    """Build a single query over the source tables, inlining dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_texts()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order, followed by `name`."""
    direct_deps = [
        relation
        for relation in _RELATION.findall(_texts()[name])
        if relation in _texts()
    ]
    return [
        dep for relation in direct_deps for dep in _resolve_dependencies(relation)
    ] + [name]


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
