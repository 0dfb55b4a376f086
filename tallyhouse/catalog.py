"""Discovery of built-in queries and their reference SQL, where available."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module, resources
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

type Query = Callable[..., DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "ingest",
    "loading",
    "marts",
    "billing",
    "audit",
    "reports",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module by name. Each takes a session and a data directory."""
    modules = (
        import_module(f"tallyhouse.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def read_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL from its package's `sql` directory, or None if there is none.

    The reference SQL is not written to scale. It documents the expected result, and tests compare the query to it.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
