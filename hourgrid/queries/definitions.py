"""Registry of the built-in queries and their SQL definitions.

A definition is a ``.sql`` file that selects from the raw tables. It can declare dependencies on other definitions
with a ``-- uses: a, b`` line.
"""

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hourgrid.queries import (
    factors,
    ingest,
    models,
    panel,
    quality,
    strategies,
    streams,
    symbols,
)

Query = Callable[[SparkSession, str], DataFrame]

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            panel,
            symbols,
            quality,
            factors,
            strategies,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def build_sql_definition(name: str) -> str:
    """Build a self-contained DuckDB statement for a definition, with its dependencies inlined as CTEs."""
    files = find_sql_files()
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = files[current].read_text(encoding="utf-8")
        dependencies[current] = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[current])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
