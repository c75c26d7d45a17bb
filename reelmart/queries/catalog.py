"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.queries import (
    analytics,
    extract,
    load,
    maintenance,
    models,
    quality,
    runs,
    streams,
    transform,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    extract,
    transform,
    load,
    runs,
    maintenance,
    quality,
    analytics,
    models,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
