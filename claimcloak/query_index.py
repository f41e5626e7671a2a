"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "operators",
    "quality",
    "disclosure",
    "custody",
    "history",
    "directory",
    "networks",
    "estimates",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"claimcloak.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries
