"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docketlake.queries import (
    access,
    analytics,
    filers,
    forecasts,
    ingest,
    quality,
    sensitive_data,
    storage,
    streams,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    quality,
    zones,
    analytics,
    filers,
    forecasts,
    storage,
    access,
    sensitive_data,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
