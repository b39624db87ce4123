"""Loyalty segment comparisons, retention metrics and segment migration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.analytics.cards import basket_sizes
from cartload.functions.loyalty import DEFAULT_SEGMENTS, Segments
from cartload.operators.cumulative import (
    UNBOUNDED_FRAME,
    CumulativeAggregate,
    position_block,
    with_cumulative,
)
from cartload.operators.skew import lookup_join
from cartload.workspace import staged

UNSEEN = "Unseen"


def _count_by_shopper(df: DataFrame, key: str, segments: Segments) -> DataFrame:
    """Count rows per shopper and ``key``, and add the shopper's segment.

    The window runs after the aggregation, over one row per value of a low-cardinality key.
    """
    counts = df.groupBy("user_id", key).agg(
        F.count("*").alias("count"), F.max("order_number").alias("highest")
    )
    max_order_number = F.max("highest").over(Window.partitionBy("user_id"))
    counts_with_max = counts.withColumn("highest", max_order_number)
    return counts_with_max.withColumn("segment", segments.label(F.col("highest")))


def _sum_over_partition(measure: str, *partition_keys: str) -> Column:
    return F.sum(measure).over(Window.partitionBy(*partition_keys))


def basket_size_distribution(
    fact: DataFrame, segments: Segments = DEFAULT_SEGMENTS
) -> DataFrame:
    """Count baskets per segment and size, with the share of baskets at least that large."""
    size_counts = (
        _count_by_shopper(basket_sizes(fact), "basket_size", segments)
        .groupBy("segment", "basket_size")
        .agg(F.sum("count").alias("basket_count"))
    )
    size_desc_window = Window.partitionBy("segment").orderBy(F.desc("basket_size"))
    cumulative_count = F.sum("basket_count").over(size_desc_window)
    return size_counts.withColumn(
        "share_at_least",
        cumulative_count / _sum_over_partition("basket_count", "segment"),
    )


def segment_department_mix(
    fact: DataFrame, segments: Segments = DEFAULT_SEGMENTS
) -> DataFrame:
    """Compute each non-null department's share of a segment's lines and lift over all shoppers."""
    department_totals = staged(
        _count_by_shopper(fact, "department", segments)
        .filter(F.col("department").isNotNull())
        .groupBy("segment", "department")
        .agg(F.sum("count").alias("total_items"), F.count("*").alias("total_users"))
    )
    segment_share = F.col("total_items") / _sum_over_partition("total_items", "segment")
    grand_total = department_totals.agg(F.sum("total_items")).first()[0]
    overall_share = _sum_over_partition("total_items", "department") / F.lit(
        grand_total
    )
    return department_totals.withColumns(
        {"segment_share": segment_share, "lift": segment_share / overall_share}
    )


def retention_curve(fact: DataFrame) -> DataFrame:
    """Compute retention at each order number that is the last for at least one shopper."""
    last_order_counts = (
        fact.groupBy("user_id")
        .agg(F.max("order_number").alias("order_number"))
        .groupBy("order_number")
        .agg(F.count("*").alias("users_stopped"))
    )
    users_stopped = F.col("users_stopped")
    users_reached = F.col("users_reached")
    curve = with_cumulative(
        last_order_counts,
        keys=[],
        order_by=[F.desc("order_number")],
        block=-position_block(F.col("order_number")),
        users_reached=CumulativeAggregate(F.sum, users_stopped),
        all_users=CumulativeAggregate(F.sum, users_stopped, UNBOUNDED_FRAME),
    )
    return curve.select(
        "order_number",
        users_stopped,
        users_reached,
        (users_reached / F.col("all_users")).alias("reach_rate"),
        ((users_reached - users_stopped) / users_reached).alias("continue_rate"),
    )


def first_basket_retention(
    fact: DataFrame, min_shoppers: int = 5, segments: Segments = DEFAULT_SEGMENTS
) -> DataFrame:
    """Compute, per product, the share of its first-order buyers who became regulars.

    ``lift`` compares that share with the baseline for all shoppers whose first order is known,
    which identifies candidate products for a welcome offer.
    """
    is_first_order = F.col("order_number") == 1
    became_regular = F.max("order_number") > segments.returning
    cohort = staged(
        fact.groupBy("user_id")
        .agg(
            F.bool_or(is_first_order).alias("started_here"),
            became_regular.alias("stayed"),
        )
        .filter("started_here")
    )
    cohort_size, retained_count = cohort.agg(F.count("*"), F.count_if("stayed")).first()

    first_baskets = (
        fact.filter(is_first_order).select("user_id", "product_id").distinct()
    )
    retention_rate = F.count_if("stayed") / F.count("*")
    return (
        lookup_join(first_baskets, cohort, ["user_id"], lookup_rows=cohort_size)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("new_shoppers"),
            F.count_if("stayed").alias("became_regular"),
            retention_rate.alias("stay_rate"),
            F.try_divide(retention_rate * cohort_size, F.lit(retained_count)).alias(
                "lift"
            ),
        )
        .filter(F.col("new_shoppers") >= min_shoppers)
    )


def segment_migration(
    fact: DataFrame, new_lines: DataFrame, segments: Segments = DEFAULT_SEGMENTS
) -> DataFrame:
    """Count shoppers by segment before and after adding validated ``new_lines`` to ``fact``."""
    published = fact.select(
        "user_id", "order_number", F.col("order_number").alias("published")
    )
    incoming = new_lines.select("user_id", "order_number")
    combined = published.unionByName(incoming, allowMissingColumns=True)
    shoppers = combined.groupBy("user_id").agg(
        F.max("published").alias("before"), F.max("order_number").alias("after")
    )
    segment_before = F.when(F.isnull("before"), UNSEEN).otherwise(
        segments.label(F.col("before"))
    )
    return shoppers.groupBy(
        segment_before.alias("segment_before"),
        segments.label(F.col("after")).alias("segment_after"),
    ).agg(F.count("*").alias("total_users"))
