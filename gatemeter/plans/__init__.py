"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries bind the operators and jobs to the standard input tables. Any output is written to a new
directory under ``spark.checkpoint.dir`` and to a sandbox namespace, never over real tables.
The ``sql`` package holds the DuckDB reference queries that the tests compare results against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatemeter.plans import (
    estimates,
    ingestion,
    models,
    prompts,
    quality,
    spend,
    streams,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return all public query functions, keyed by function name."""
    return {
        name: function
        for module in (
            ingestion,
            quality,
            spend,
            prompts,
            models,
            traffic,
            streams,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
