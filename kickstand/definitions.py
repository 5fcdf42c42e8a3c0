"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package keeps them in its ``sql`` folder. They favor clarity over scalability, and the tests
compare the Spark results against them. Statements refer to raw tables and to each other by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by file stem."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement ``name`` in topological order."""
    dependencies: dict[str, None] = {}
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name]):
        if table in statements():
            dependencies |= dict.fromkeys([*resolve_dependencies(table), table])
    return list(dependencies)


def build_standalone_sql(name: str) -> str:
    """Build a single query that computes ``name`` from raw tables, with dependencies as CTEs."""
    ctes = (
        f"{table} AS (\n{statements()[table]}\n)"
        for table in [*resolve_dependencies(name), name]
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
