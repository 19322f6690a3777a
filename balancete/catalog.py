"""Discovery of queries and jobs by name, and loading of their equivalent DuckDB SQL where available."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = ("jobs", "streaming", "analysis", "models", "views")


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module whose first two parameters are `spark, data_dir`."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_queries() -> dict[str, Query]:
    """Import every module in the query packages and return their queries by name."""
    queries = {}
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"balancete.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(importlib.import_module(module_info.name))
    return queries


def prepend_common_sql(statement: str) -> str:
    """Prepend `common.sql` to a DuckDB statement so that it can use the shared definitions."""
    common_sql_file = resources.files("balancete") / "common.sql"
    return f"{common_sql_file.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"


def load_equivalent_sql(query: Query) -> str | None:
    """Load the DuckDB SQL that returns the same rows as a query, or return None if there is none.

    The SQL is stored in `sql/<name>.sql` next to the query's module and reads views named after the input tables.
    """
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    return (
        prepend_common_sql(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
