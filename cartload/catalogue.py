"""Registry of built-in queries. Each takes a session and a data path and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartload.analytics import queries as analytics
from cartload.learning import queries as learning
from cartload.plans import queries as plans
from cartload.profiling import queries as profiling
from cartload.quality import queries as quality
from cartload.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (plans, quality, analytics, profiling, streaming, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
