"""Report registry, built from the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "orders",
    "sources",
    "quality",
    "scoring",
    "scenarios",
    "history",
    "briefing",
    "tariffs",
    "sourcing",
    "delivery",
    "models",
    "plans",
)


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions, keyed by name.

    Each takes a session and a directory of Parquet tables, followed by its own options.
    """
    modules = [import_module(f"quayside.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
