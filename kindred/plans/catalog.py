"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kindred.plans import (
    features,
    graph,
    hashing,
    live,
    models,
    ratings,
    recall,
    similarity,
    slope_one,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    similarity,
    slope_one,
    recall,
    ratings,
    features,
    hashing,
    graph,
    models,
    live,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
