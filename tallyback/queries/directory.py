"""Discover the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyback.queries import (
    builds,
    cleaning,
    estimates,
    feeds,
    follow_up,
    leakage,
    marts,
    monitoring,
    reports,
    upkeep,
)

_MODULES = (
    cleaning,
    feeds,
    monitoring,
    follow_up,
    leakage,
    marts,
    reports,
    builds,
    upkeep,
    estimates,
)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
