"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans.loading",
    "plans.reporting",
    "plans.quality",
    "plans.history",
    "plans.analytics",
    "plans.identity",
    "plans.models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module. Each takes a session and an exports directory."""
    modules = [
        import_module(f"rollbook.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
