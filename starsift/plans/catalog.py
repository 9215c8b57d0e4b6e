"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    businesses,
    cleaning,
    files,
    forecast,
    profiling,
    rating,
    streams,
    text,
    users,
)

MODULES = (
    files,
    cleaning,
    profiling,
    users,
    businesses,
    text,
    rating,
    forecast,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
