"""Registry of named queries: every ``<name>_query(spark, data_dir)`` function in the library.

A named query runs a report, job, stream or model on the tables in ``data_dir`` using the default
dates, and writes any output to a new scratch directory. Most have an independent DuckDB reference
implementation, at ``sql/<name>.sql`` next to their module, that the tests compare against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "feedpulse.plans",
    "feedpulse.jobs",
    "feedpulse.streaming",
    "feedpulse.models",
)


def discover_queries() -> dict[str, Query]:
    """Return all named queries, sorted by name."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.endswith("_query"):
                    queries[name.removesuffix("_query")] = function
    return dict(sorted(queries.items()))


def load_sql_statements() -> dict[str, str]:
    """Load self-contained DuckDB SQL over the input tables for each query that has a SQL file."""
    statements = {}
    for package in _PACKAGES:
        sql_dir = resources.files(package) / "sql"
        for file in sql_dir.iterdir() if sql_dir.is_dir() else ():
            statements[file.name.removesuffix(".sql")] = prepend_shared_ctes(
                file.read_text("utf-8")
            )
    return dict(sorted(statements.items()))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``bots``, to a SQL statement."""
    shared_ctes = (
        resources.files("feedpulse.sources") / "parsed_inputs.sql"
    ).read_text("utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement})"
