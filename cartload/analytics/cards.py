"""Queries for the eleven dashboard cards. Each takes the fact table without deduplicating lines.

Most cards return the same result from one of two much smaller rollups, which are shared across
cards during a full dashboard refresh.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.analytics.name_pairs import top_name_pairs
from cartload.functions.loyalty import DEFAULT_SEGMENTS, Segments
from cartload.functions.ratios import rounded_percent, rounded_ratio
from cartload.schemas import DAYS_SINCE_PRIOR

_ROLLED_UP_LINES_COL = "rolled_up_lines"


def order_rollup(fact: DataFrame) -> DataFrame:
    """Pre-aggregate the fact table for the order interval, basket size, loyalty and peak time cards."""
    order_cols = [
        "order_id",
        "user_id",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        DAYS_SINCE_PRIOR,
    ]
    return fact.groupBy(*order_cols).agg(F.count("*").alias(_ROLLED_UP_LINES_COL))


def product_rollup(fact: DataFrame) -> DataFrame:
    """Pre-aggregate the fact table for the product and aisle rankings."""
    by_product = fact.groupBy("product_name", "aisle", "department")
    return by_product.agg(
        F.count("*").alias(_ROLLED_UP_LINES_COL), F.sum("reordered").alias("reordered")
    )


def _line_count_expr(df: DataFrame) -> Column:
    return (
        F.sum(_ROLLED_UP_LINES_COL)
        if _ROLLED_UP_LINES_COL in df.columns
        else F.count("*")
    )


def avg_days_between_orders(fact: DataFrame) -> DataFrame:
    """Return the mean days between orders, weighted by line count and ignoring nulls."""
    weight = (
        F.col(_ROLLED_UP_LINES_COL)
        if _ROLLED_UP_LINES_COL in fact.columns
        else F.lit(1)
    )
    mean = F.sum(F.col(DAYS_SINCE_PRIOR).cast("double") * weight) / F.sum(
        F.when(F.isnotnull(DAYS_SINCE_PRIOR), weight)
    )
    return fact.agg(mean.alias("avg_days_between_orders"))


def avg_basket_size(fact: DataFrame) -> DataFrame:
    """Return the mean number of lines per order."""
    orders = fact.groupBy("order_id").agg(_line_count_expr(fact).alias("lines"))
    return orders.agg(F.avg("lines").alias("avg_basket_size"))


def loyalty_segments(
    fact: DataFrame, segments: Segments = DEFAULT_SEGMENTS
) -> DataFrame:
    """Count the shoppers in each non-empty loyalty segment."""
    shoppers = fact.groupBy("user_id").agg(
        segments.label(F.max("order_number")).alias("segment")
    )
    return shoppers.groupBy("segment").agg(F.count("*").alias("total_users"))


def orders_by_day(fact: DataFrame) -> DataFrame:
    """Count distinct orders for each day-of-week code present in the data."""
    return _count_orders_by(fact, "order_dow")


def orders_by_hour(fact: DataFrame) -> DataFrame:
    """Count distinct orders for each hour present in the data."""
    return _count_orders_by(fact, "order_hour_of_day")


def _count_orders_by(fact: DataFrame, key: str) -> DataFrame:
    return (
        fact.groupBy(key)
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .orderBy(key)
    )


def top_departments(fact: DataFrame) -> DataFrame:
    """Count distinct orders and lines per non-null department, sorted by line count descending."""
    return (
        fact.filter(F.col("department").isNotNull())
        .groupBy("department")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count("*").alias("total_items"),
        )
        .orderBy(F.desc("total_items"), "department")
    )


def top_products(fact: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top product names by line count, with their reorder counts."""
    totals = reorder_totals(fact, ["product_name"]).drop("reorder_rate_pct")
    return totals.orderBy(F.desc("total_purchases"), "product_name").limit(limit)


def product_reorder_rate(
    fact: DataFrame, min_lines: int = 5, limit: int = 20
) -> DataFrame:
    """Return the top product names by reorder rate."""
    return _top_by_reorder_rate(
        fact, ["product_name"], min_lines, limit
    ).withColumnsRenamed(
        {"total_purchases": "total_appearance", "total_reorder": "total_reordered"}
    )


def aisle_performance(
    fact: DataFrame, min_lines: int = 5, limit: int = 20
) -> DataFrame:
    """Return the top aisles by reorder rate. A null department forms its own group."""
    ranking = _top_by_reorder_rate(fact, ["aisle", "department"], min_lines, limit)
    return ranking.withColumnRenamed("total_purchases", "total_items")


def reorder_totals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the line count, reorder count and rounded reorder percentage per group."""
    line_count = _line_count_expr(lines)
    reorder_count = F.sum("reordered")
    return lines.groupBy(*keys).agg(
        line_count.alias("total_purchases"),
        reorder_count.alias("total_reorder"),
        rounded_percent(reorder_count, line_count).alias("reorder_rate_pct"),
    )


def _top_by_reorder_rate(
    fact: DataFrame, keys: Sequence[str], min_lines: int, limit: int
) -> DataFrame:
    return (
        reorder_totals(fact, keys)
        .filter(F.col("total_purchases") >= min_lines)
        .orderBy(F.desc("reorder_rate_pct"), *map(F.asc_nulls_last, keys))
        .limit(limit)
    )


def product_pairs(fact: DataFrame, min_count: int = 3, limit: int = 30) -> DataFrame:
    """Return the product name pairs whose lines most often co-occur in an order."""
    return top_name_pairs(fact, min_count, limit)


def basket_sizes(fact: DataFrame) -> DataFrame:
    """Return the line count as ``basket_size`` per shopper, order and order number."""
    by_order = fact.groupBy("user_id", "order_id", "order_number")
    return by_order.agg(_line_count_expr(fact).alias("basket_size"))


def basket_size_by_segment(
    fact: DataFrame, segments: Segments = DEFAULT_SEGMENTS
) -> DataFrame:
    """Return the mean basket size and shopper count per loyalty segment, largest mean first.

    Baskets are aggregated per shopper before segments are assigned, which avoids shuffling a
    shopper's full history to a single task.
    """
    shoppers = (
        basket_sizes(fact)
        .groupBy("user_id")
        .agg(
            segments.label(F.max("order_number")).alias("segment"),
            F.sum("basket_size").alias("lines"),
            F.count("*").alias("baskets"),
        )
    )
    return (
        shoppers.groupBy("segment")
        .agg(
            rounded_ratio(F.sum("lines"), F.sum("baskets")).alias("avg_basket_size"),
            F.count("*").alias("total_users"),
        )
        .orderBy(F.desc("avg_basket_size"), "segment")
    )
