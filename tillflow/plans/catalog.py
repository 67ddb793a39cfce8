"""Look up named queries and their equivalent SQL statements."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("streams", "sales", "lateness", "messages", "pricing", "feed", "models")

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statement(name: str) -> str | None:
    """Return the DuckDB SQL in ``NAME.sql``, or None if the file does not exist.

    The SQL reads views named after the tables. ``{{other}}`` expands to the contents of ``other.sql``.
    """
    for area in AREAS:
        file = resources.files(f"{__package__}.{area}") / f"{name}.sql"
        if file.is_file():
            return _INCLUDE.sub(
                lambda match: f"\n{sql_statement(match[1])}", file.read_text()
            )
    return None
