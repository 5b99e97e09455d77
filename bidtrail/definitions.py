"""Reference DuckDB SQL definitions of each job's output under the default settings.

Each ``sql/<job>.sql`` file is stored next to its job and may select from the source tables and from other
definitions. They are written for clarity rather than scale; the tests compare the Spark jobs against them.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_standalone_sql(statement: str) -> str:
    """Prepend the statement's transitive dependencies as CTEs, so it needs only the source tables."""
    dependencies = {}
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_dependencies(statements()[name])
            pending += dependencies[name]
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statements()[name]})" for name in cte_order
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if dependencies else statement
    )


def get_job_sql(job_name: str) -> str:
    """Return the standalone reference SQL for a job."""
    return build_standalone_sql(statements()[job_name])


def _find_dependencies(statement: str) -> list[str]:
    return sorted(
        statements().keys() & set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement))
    )
