"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingestion",
    "features",
    "training",
    "scoring",
    "evaluation",
    "monitoring",
    "streams",
)

_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\((\w+)\))?")


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    modules = [
        import_module(f"{__package__}.{area}.{module_name}")
        for area in AREAS
        for module_name in ("queries", "steps")
    ]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str | None:
    """Load a query's equivalent DuckDB SQL over the input tables, or return None if it has none.

    In a `.sql` file, `@other` includes another file as a subquery, and `@other(relation)` also
    substitutes `relation` for that file's `$rows` placeholder.
    """

    def expand_include(match: re.Match) -> str:
        return (
            f"(\n{load_reference_sql(match[1]).replace('$rows', match[2] or '$rows')})"
        )

    for area in (*AREAS, "shared"):
        sql_file = files(__package__) / area / f"{name}.sql"
        if sql_file.is_file():
            return _INCLUDE_PATTERN.sub(
                expand_include, sql_file.read_text(encoding="utf-8")
            )
    return None
