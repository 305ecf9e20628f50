"""DuckDB reference SQL that defines the expected results of the Spark queries.

Each statement is a file in the ``sql`` directory next to its query. It can select from the input
tables and reference other statements by file name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_spec_names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return set(_load_statements())


def get_sql_spec(name: str) -> str:
    """Return the named statement as a self-contained query over the input tables."""
    return prepend_dependency_ctes(f"SELECT * FROM {name}")


def prepend_dependency_ctes(query: str) -> str:
    """Prepend the transitive dependencies of ``query`` as CTEs, in topological order."""
    dependencies = {}
    pending = _find_referenced_statements(query)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_referenced_statements(_load_statements()[name])
            pending += dependencies[name]
    if not dependencies:
        return query
    ordered_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})" for name in ordered_names
    )
    return f"WITH {ctes}\n{query}"


def _find_referenced_statements(query: str) -> list[str]:
    return sorted(set(_TABLE_NAME.findall(query)) & list_spec_names())


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
