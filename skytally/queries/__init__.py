"""Entry points for all jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is read-only and holds the landed tables as ``<name>.parquet``. Queries that need to
write data create a new warehouse under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytally.queries import (
    anomalies,
    cleaning,
    flights,
    health,
    ingestion,
    streams,
    traffic,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            cleaning,
            traffic,
            flights,
            health,
            anomalies,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
