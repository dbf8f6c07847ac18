"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airmart.queries import (
    airspace,
    audits,
    curated,
    feed_health,
    flights,
    predictions,
    streams,
    transport,
    upkeep,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    curated,
    transport,
    warehouse,
    upkeep,
    streams,
    audits,
    feed_health,
    airspace,
    flights,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions with the signature `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
