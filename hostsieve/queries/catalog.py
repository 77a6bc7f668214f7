"""Look up the predefined queries and their reference SQL by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hostsieve import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's functions that take `spark` and `data_dir`, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries_by_name[name] = function
    return queries_by_name


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of a query with default arguments, if it has one."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
