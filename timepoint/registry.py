"""Registry of transit queries, discovered from the public functions of each package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "alerts",
    "catalog",
    "enrichment",
    "incremental",
    "learning",
    "network",
    "operations",
    "plans",
    "predictions",
    "quality",
    "sketches",
    "spatial",
    "streaming",
    "sync",
)


def all_queries() -> dict[str, Query]:
    """Return all transit feed queries, keyed by name. Each takes a SparkSession and an extract folder."""
    modules = [
        importlib.import_module(f"timepoint.{package}.queries") for package in PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
