"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wordtide.queries import (
    areas,
    diagnostics,
    estimates,
    experiments,
    forecasts,
    quality,
    selection,
    terms,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> list[Query]:
    """Return the public functions defined in a query module."""
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name and ordered by topic."""
    modules = (
        quality,
        terms,
        estimates,
        selection,
        forecasts,
        diagnostics,
        experiments,
        areas,
    )
    return {
        query.__name__: query
        for module in modules
        for query in get_module_queries(module)
    }
