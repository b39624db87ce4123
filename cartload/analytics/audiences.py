"""Audience analytics: active user counts and look-alike shoppers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.similarity import find_similar_sets

# Theta sketches with 2**14 nominal entries are exact up to that many shoppers, with a 0.8 percent
# standard error above it. Input order and duplicates do not affect a sketch.
SKETCH_LG_NOM_ENTRIES = 14


def daily_shopper_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and a mergeable ``shoppers`` sketch per department and fetch date."""
    valid_lines = lines.filter(
        F.col("user_id").isNotNull() & F.col("department_id").isNotNull()
    )
    return valid_lines.groupBy(
        "department_id", F.to_date("fetched_at").alias("fetched_on")
    ).agg(
        F.count("*").alias("line_count"),
        F.theta_sketch_agg("user_id", SKETCH_LG_NOM_ENTRIES).alias("shoppers"),
    )


def active_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct shoppers per department from ``start_date`` to ``end_date``, inclusive."""
    sketches_in_range = sketches.filter(
        F.col("fetched_on").between(start_date, end_date)
    )
    return sketches_in_range.groupBy("department_id").agg(
        _distinct_shoppers().alias("users")
    )


def active_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and rolling-window distinct shoppers per department and date with a sketch."""
    is_window_end = F.col("age") == 0
    exploded = sketches.withColumn("age", F.explode(F.lit(list(range(window_days)))))
    return (
        exploded.groupBy(
            "department_id", F.date_add("fetched_on", "age").alias("fetched_on")
        )
        .agg(
            F.max(F.when(is_window_end, F.col("line_count"))).alias("line_count"),
            F.max(F.when(is_window_end, F.theta_sketch_estimate("shoppers"))).alias(
                "day_users"
            ),
            _distinct_shoppers().alias("week_users"),
        )
        .filter(F.col("line_count").isNotNull())
    )


def _distinct_shoppers() -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg("shoppers", SKETCH_LG_NOM_ENTRIES))


def similar_shoppers(
    fact: DataFrame, min_similarity: float = 0.5, min_repeat_products: int = 5
) -> DataFrame:
    """Find pairs of shoppers with similar sets of repeat products (bought in multiple orders).

    Metrics are exact for every returned pair, but a few qualifying pairs may be missed.
    """
    repeat_products = (
        fact.groupBy("user_id", "product_id")
        .agg((F.min("order_id") < F.max("order_id")).alias("bought_again"))
        .filter("bought_again")
    )
    pairs = find_similar_sets(
        repeat_products, "user_id", "product_id", min_similarity, min_repeat_products
    )
    return pairs.toDF("user_a", "user_b", "shared_products", "similarity")
