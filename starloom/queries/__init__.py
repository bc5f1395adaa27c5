"""Named queries, each of which runs a job with its standard parameters on a directory of the standard tables.

A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Job output is written to scratch
space. Where the result can be expressed in SQL, the matching ``*_sql`` module provides a DuckDB reference query.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_FAMILIES = ("profiling", "neighbours", "factors", "evaluating", "live")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every query family module, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{family}") for family in QUERY_FAMILIES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
