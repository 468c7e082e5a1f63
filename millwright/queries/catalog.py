"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millwright.queries import (
    etl,
    feed,
    graph,
    loading,
    machines,
    models,
    quality,
    rollup,
    streams,
    work_orders,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    etl,
    feed,
    loading,
    rollup,
    graph,
    machines,
    work_orders,
    quality,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
