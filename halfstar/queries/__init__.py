"""Predefined queries over a data directory.

Each query takes a SparkSession and the directory containing the ``halfstar.sources.tables`` tables,
and returns a DataFrame. Queries write only to scratch directories; to persist outputs, call the
job in ``halfstar.plans`` or ``halfstar.streaming`` with your own output directory.

Each module has a companion ``<module>_sql`` with the DuckDB reference SQL used by the tests.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from halfstar.queries import (
    additive,
    exploring,
    loading,
    model_steps,
    preparing,
    splitting,
    streams,
    summary_steps,
    table_steps,
)

Query = Callable[[SparkSession, str], DataFrame]
MODULES = (
    loading,
    exploring,
    preparing,
    splitting,
    additive,
    streams,
    table_steps,
    summary_steps,
    model_steps,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries (public functions) defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in get_module_queries(module).items()
    }
