"""Reference implementations of the reports in DuckDB SQL, used to validate the Spark plans.

Each ``.sql`` file in the plans and streaming packages defines one result from the input tables
and the dependencies in its ``-- Uses:`` line. Where possible, they use a different algorithm than
the Spark code: recursion instead of closed forms, and as-of joins instead of forward filling.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    folders = (
        files("holdbook") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def resolve_build_order(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(definitions()[name])
        for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            step for dep in direct_deps for step in resolve_build_order(dep)
        ),
        name,
    ]


def build_statement(name: str) -> str:
    """Build a single SQL statement that computes ``name`` from the input tables alone."""
    ctes = (
        f"{step} AS MATERIALIZED (\n{definitions()[step]})"
        for step in resolve_build_order(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
