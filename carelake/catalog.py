"""Discover the hospital queries, which are the public functions of the ``queries`` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from carelake import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and a landing directory."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
        if module_info.name.endswith(".queries")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
