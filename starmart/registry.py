"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "history",
    "reports",
    "learning",
    "streaming",
    "steps",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module."""
    modules = (import_module(f"starmart.{package}.queries") for package in _PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in public_functions(module).items()
    }


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `module`, in definition order."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
