"""Shopper visit histories. A visit is all of a shopper's lines with the same order number.

A wholesale account can have millions of visits, so windows are always partitioned into blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.columns import bit
from cartload.operators.cumulative import (
    UNBOUNDED_FRAME,
    CumulativeAggregate,
    position_block,
    with_cumulative,
)
from cartload.operators.skew import lookup_join
from cartload.schemas import DAYS_SINCE_PRIOR
from cartload.workspace import staged

VISIT_KEYS = ("user_id", "order_number")
VISITS_PER_PATTERN = 64


def visit_timeline(fact: DataFrame) -> DataFrame:
    """Return one row per visit with its position in the shopper's history.

    Adds ``lines`` (line count), ``gap`` (maximum days since the prior order), ``visit`` (1-based
    index, consecutive even if order numbers are missing), ``day`` (running sum of gaps) and
    ``user_visits`` (the shopper's total visit count).
    """
    visits = fact.groupBy(*VISIT_KEYS).agg(
        F.max(DAYS_SINCE_PRIOR).cast("double").alias("gap"), F.count("*").alias("lines")
    )
    return with_cumulative(
        staged(visits),
        keys=["user_id"],
        order_by=["order_number"],
        block=position_block(F.col("order_number")),
        visit=CumulativeAggregate(F.sum, F.lit(1)),
        day=CumulativeAggregate(F.sum, F.coalesce("gap", F.lit(0.0))),
        user_visits=CumulativeAggregate(F.sum, F.lit(1), UNBOUNDED_FRAME),
    )


def visits_ago() -> Column:
    """Return the offset from the shopper's latest visit: 0 for the latest, 1 for the previous."""
    return F.col("user_visits") - F.col("visit")


def purchases(fact: DataFrame, *visit_columns: str) -> DataFrame:
    """Return one row per visit and distinct product.

    Includes ``visit``, ``user_visits`` and any ``visit_columns`` from ``visit_timeline``.
    """
    # Deduplicate after the join to reuse its partitioning.
    return _join_visit_timeline(fact, *visit_columns).distinct()


def purchase_patterns(fact: DataFrame) -> DataFrame:
    """Encode ``purchases`` as compact bitmaps, one row per shopper, product and range of visits.

    ``pattern`` is a bit string ordered newest to oldest, starting at visit offset ``ago``. For
    example, ``"1101"`` means the product was bought at offsets ``ago``, ``ago + 1`` and
    ``ago + 3``, so ``times`` is 3. ``is_whole`` is true if the shopper's entire history fits in
    one pattern.
    """
    bit_index = visits_ago() % VISITS_PER_PATTERN
    return (
        _join_visit_timeline(fact)
        .groupBy(
            "user_id",
            "product_id",
            "user_visits",
            (visits_ago() - bit_index).alias("ago"),
        )
        .agg(
            F.reverse(F.bin(F.bit_or(bit(bit_index)))).alias("pattern"),
            F.bit_count(F.bit_or(bit(bit_index))).alias("times"),
        )
        .withColumn("is_whole", F.col("user_visits") <= VISITS_PER_PATTERN)
    )


def _join_visit_timeline(fact: DataFrame, *visit_columns: str) -> DataFrame:
    timeline = staged(
        visit_timeline(fact).select(*VISIT_KEYS, "visit", "user_visits", *visit_columns)
    )
    lines = fact.select(*VISIT_KEYS, "product_id")
    return lookup_join(
        lines,
        timeline,
        VISIT_KEYS,
        lookup_rows=timeline.count(),
        row_count=fact.count(),
    )


def with_running_aggregates(
    df: DataFrame,
    position_col: str,
    row_count: int | None = None,
    **aggregates: CumulativeAggregate
) -> DataFrame:
    """Add running aggregates per shopper and product, ordered by ``position_col`` (in visits)."""
    return with_cumulative(
        df,
        keys=["user_id", "product_id"],
        order_by=[position_col],
        block=position_block(F.col(position_col)),
        spans_blocks=position_block(F.col("user_visits")) > 0,
        row_count=row_count,
        **aggregates,
    )
