"""Look up predefined queries by name, along with the reference SQL they are tested against."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

QUERY_DOMAINS = [
    "ingestion",
    "bronze",
    "silver",
    "dashboard",
    "monitoring",
    "revenue",
    "clients",
    "products",
]


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [
        import_module(f"{__package__}.{domain}.queries") for domain in QUERY_DOMAINS
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_expected_sql(name: str) -> str | None:
    """Return the reference DuckDB SQL for query ``name``, or None if it has none.

    The SQL runs against views of the input tables. An ``{other}`` placeholder expands to the query in ``other.sql``.
    """
    for domain in QUERY_DOMAINS:
        sql_file = resources.files(__package__) / domain / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\{([a-z_]+)\}",
                lambda match: f"(\n{load_expected_sql(match[1])})",
                sql_file.read_text("utf-8"),
            )
    return None
