"""Catalog of built-in queries over a data directory, and their SQL equivalents."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "reports",
    "operators",
    "ingest",
    "quality",
    "changes",
    "trends",
    "spatial",
    "estimates",
    "models",
    "streaming",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's `queries` module, keyed by name."""
    module = import_module(f"beatledger.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name. Each takes a SparkSession and a data directory."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def load_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB statement equivalent to the query `name`, or None if it has none.

    The SQL is read from `<name>.sql` in the query's package. A `-- uses: a, b` line in that file
    includes `a.sql` and `b.sql` as CTEs named `a` and `b`.
    """
    files = (resources.files("beatledger") / area / f"{name}.sql" for area in AREAS)
    sql = next((file.read_text("utf-8") for file in files if file.is_file()), None)
    uses_match = sql and re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_equivalent_sql(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
