"""Build complete DuckDB statements from the ``.sql`` files alongside the queries.

A file can select from another file by name. A ``$name`` reference inlines that statement as a
subquery instead, so its table names resolve against the enclosing ``with`` clause.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build one statement over the input tables for the named file, with dependencies as CTEs."""
    sql_by_name, deps, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = _SQL_FILES[current].read_text()
        sources = re.findall(r"\b(?:from|join)\s+(\w+)", sql_by_name[current])
        deps[current] = sorted(_SQL_FILES.keys() & set(sources) - {current})
        pending += [source for source in deps[current] if source not in sql_by_name]
    ctes = [
        f"{cte} as (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    ]
    statement = "with " + ",\n".join(ctes) + f"\nselect * from {name}"
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"({build_statement(match[1])})", statement
    )
