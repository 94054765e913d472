"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starcast.plans import (
    examples,
    features,
    forest,
    ingest,
    listings,
    network,
    ratings,
    streams,
    tips,
)

MODULES = (
    ingest,
    listings,
    tips,
    features,
    examples,
    forest,
    network,
    ratings,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
