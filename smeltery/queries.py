"""Discover warehouse queries: functions that take a Spark session and an extract directory.

If a query can be expressed in SQL, the ``sql`` folder next to its module contains
``<function name>.sql``, in DuckDB's dialect over the input tables and the CTEs in ``terms.sql``.
This reference SQL is written for clarity rather than scale, and tests check the query against it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

import smeltery

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "audits",
    "learning",
    "plans",
    "quality",
    "reports",
    "sketches",
    "sources",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    packages = (
        importlib.import_module(f"{smeltery.__name__}.{name}") for name in PACKAGES
    )
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to make a statement self-contained."""
    shared_ctes = (files(smeltery) / "terms.sql").read_text("utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement})"
