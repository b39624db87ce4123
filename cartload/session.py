"""Spark session configuration and partition sizing for the jobs."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Share the codegen cache across jobs and their streams to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MIN_ROWS_PER_TASK = 40_000
MAX_ROWS_PER_TASK = 4_000_000
MAX_HELD_ROWS = 1_000_000
MAX_TASKS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("cartload")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any ``settings`` not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, row_count: float, max_rows: int | None = None
) -> int:
    """Estimate the task count for about ``row_count`` rows, preferring a core count multiple.

    Adaptive query execution sizes partitions by shuffle bytes, so it allocates too few tasks
    when rows compress well or fan out after the shuffle.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(row_count / (max_rows or MAX_ROWS_PER_TASK) / cores)
    return max(
        1, min(cores * waves, math.ceil(row_count / MIN_ROWS_PER_TASK), MAX_TASKS)
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int | None
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` ahead of a sort or hash operation.

    The partition count scales with the row count to limit partition size. If ``row_count`` is
    None, partitioning is left to Spark.
    """
    if row_count is None:
        return rows
    return rows.repartition(
        estimate_task_count(rows.sparkSession, row_count, MAX_HELD_ROWS), *keys
    )
