"""Exact quantiles of groups with any number of distinct values.

Spark's built-in exact percentile holds a group's distinct values in one task's memory. This module
keeps them as rows and ranks them in blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.cumulative import (
    UNBOUNDED_FRAME,
    CumulativeAggregate,
    magnitude_block,
    with_cumulative,
)


def ranked_counts(
    counts: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Add the cumulative and total counts per group that ``quantile`` requires.

    ``counts`` must be materialized and contain ``keys``, a finite ``value`` and its ``count``.
    """
    return with_cumulative(
        counts,
        keys,
        order_by=["value"],
        block=magnitude_block(F.col("value")),
        row_count=row_count,
        so_far=CumulativeAggregate(F.sum, F.col("count")),
        total=CumulativeAggregate(F.sum, F.col("count"), UNBOUNDED_FRAME),
    )


def quantile(probability: float) -> Column:
    """Aggregate ``ranked_counts`` to the value interpolated at ``probability * (n - 1)``."""
    position = probability * (F.col("total") - 1)
    lower = F.min(F.when(F.col("so_far") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("so_far") > F.ceil(position), F.col("value")))
    return lower + F.max(position - F.floor(position)) * (upper - lower)
