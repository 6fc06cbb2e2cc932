"""The one-call queries of all packages, by name. Each takes a session and a folder of staging tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("sources", "quality", "warehouse", "plans", "reports", "mining", "models")


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a ``queries`` module defines."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_named_queries() -> dict[str, Query]:
    """The queries of all packages."""
    modules = [import_module(f"tallymart.{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
