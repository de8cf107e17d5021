"""Registry for looking up queries by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from schemaferry.queries import (
    catalog,
    conversion,
    dependencies,
    history,
    object_lists,
    passes,
    reports,
    streams,
)

QUERY_MODULES = [
    passes,
    catalog,
    object_lists,
    history,
    reports,
    conversion,
    dependencies,
    streams,
]


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
