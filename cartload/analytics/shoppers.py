"""Shopper behaviour metrics: product preferences, order frequency and repeat purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.analytics.visits import (
    VISIT_KEYS,
    with_running_aggregates,
    purchase_patterns,
    purchases,
)
from cartload.functions.columns import most_frequent_value
from cartload.functions.loyalty import DEFAULT_SEGMENTS, Segments
from cartload.operators.cumulative import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    CumulativeAggregate,
)
from cartload.operators.quantiles import quantile, ranked_counts
from cartload.operators.skew import group_by_high_cardinality
from cartload.schemas import DAYS_SINCE_PRIOR
from cartload.workspace import staged


def user_summary(fact: DataFrame, segments: Segments = DEFAULT_SEGMENTS) -> DataFrame:
    """Return one row per shopper with volumes, reorder rate, segment and top department."""
    by_department = fact.groupBy("user_id", "department").agg(
        F.count("*").alias("lines"),
        F.sum("reordered").alias("reorders"),
        F.max("order_number").alias("max_order_number"),
    )
    known_department_lines = F.when(
        F.col("department").isNotNull(), F.col("lines")
    ).otherwise(0)
    totals = by_department.groupBy("user_id").agg(
        F.sum("lines").alias("line_count"),
        F.sum("reorders").alias("reorders"),
        F.max("max_order_number").alias("max_order_number"),
        most_frequent_value(F.col("department"), known_department_lines).alias(
            "top_department"
        ),
    )
    distinct_counts = fact.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("product_id").alias("product_count"),
    )
    return distinct_counts.join(totals, "user_id").select(
        "user_id",
        "order_count",
        "product_count",
        "line_count",
        (F.col("line_count") / F.col("order_count")).alias("avg_basket_size"),
        (F.col("reorders") / F.col("line_count")).alias("reorder_rate"),
        "max_order_number",
        segments.label(F.col("max_order_number")).alias("segment"),
        "top_department",
    )


def reorder_reminders(fact: DataFrame, lead_days: int = 1) -> DataFrame:
    """Compute reminder times: ``lead_days`` before each shopper's median order interval elapses.

    Reminders use the shopper's most frequent order hour. Each order is counted once, and the
    median is exact regardless of the number of distinct intervals.
    """
    orders = fact.groupBy("user_id", "order_id").agg(
        F.max(DAYS_SINCE_PRIOR).cast("double").alias("gap"),
        F.min("order_hour_of_day").alias("hour"),
    )
    order_counts = staged(orders.groupBy("user_id", "gap", "hour").count())
    total_count = F.sum("count")
    gap_counts = order_counts.groupBy("user_id", F.col("gap").alias("value")).agg(
        total_count.alias("count")
    )
    gap_stats = (
        ranked_counts(gap_counts.filter(F.isnotnull("value")), ["user_id"])
        .groupBy("user_id")
        .agg(total_count.alias("gap_count"), quantile(0.5).alias("median_gap"))
    )
    usual_hours = (
        order_counts.groupBy("user_id", "hour")
        .agg(total_count.alias("count"))
        .groupBy("user_id")
        .agg(most_frequent_value(F.col("hour"), F.col("count")).alias("usual_hour"))
    )
    delay_days = F.greatest(F.floor("median_gap") - lead_days, F.lit(0)).cast("int")
    return gap_stats.withColumn("remind_after_days", delay_days).join(
        usual_hours, "user_id"
    )


def subscription_candidates(fact: DataFrame, min_streak: int = 3) -> DataFrame:
    """Find shopper-product pairs with purchases in at least ``min_streak`` consecutive visits."""
    purchase_count = F.col("times")
    patterns = with_running_aggregates(
        purchase_patterns(fact).filter(
            (purchase_count >= min_streak) | ~F.col("is_whole")
        ),
        "ago",
        row_count=fact.count(),
        times_since=CumulativeAggregate(F.sum, purchase_count, PRECEDING_FRAME),
        product_visits=CumulativeAggregate(F.sum, purchase_count, UNBOUNDED_FRAME),
    )
    runs = patterns.select(
        "*", F.posexplode(F.split("pattern", "0")).alias("zeros", "run")
    )

    # Gaps and islands: runs form one streak if the same number of later visits lack the product.
    later_misses = F.col("ago") - F.coalesce("times_since", F.lit(0)) + F.col("zeros")
    group_keys = ["user_id", "product_id", "user_visits", "product_visits"]
    streaks = (
        runs.filter(F.col("run") != "")
        .groupBy(*group_keys, later_misses.alias("later_misses"))
        .agg(F.sum(F.length("run")).alias("length"))
    )
    current_streak = F.when(F.col("later_misses") == 0, F.col("length")).otherwise(0)
    return (
        streaks.groupBy(*group_keys)
        .agg(
            F.max("length").alias("longest_streak"),
            F.max(current_streak).alias("current_streak"),
        )
        .filter(F.col("longest_streak") >= min_streak)
    )


def product_repurchase_interval(fact: DataFrame, min_intervals: int = 5) -> DataFrame:
    """Compute each product's mean and median days between purchases by the same shopper.

    Intervals are sums of recorded order gaps, so they are lower bounds when visits are missing.
    """
    purchase_history = with_running_aggregates(
        purchases(fact, "day"),
        "visit",
        row_count=fact.count(),
        times_bought=CumulativeAggregate(F.sum, F.lit(1)),
        previous_day=CumulativeAggregate(F.max, F.col("day"), PRECEDING_FRAME),
    )
    # Every repeat buyer has exactly one second purchase, so counting those avoids a distinct count.
    intervals = staged(
        purchase_history.filter(F.col("times_bought") > 1)
        .groupBy("product_id", (F.col("day") - F.col("previous_day")).alias("value"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("times_bought") == 2).alias("buyers"),
        )
    )
    return (
        ranked_counts(intervals, ["product_id"], intervals.count())
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("interval_count"),
            F.sum("buyers").alias("repeat_buyers"),
            (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias(
                "mean_days"
            ),
            quantile(0.5).alias("median_days"),
        )
        .filter(F.col("interval_count") >= min_intervals)
    )


def basket_trend_by_order_number(fact: DataFrame, last_stage: int = 100) -> DataFrame:
    """Compute basket size, reorder share and carry-over share per order number.

    Order numbers from ``last_stage`` upward share one bucket. Each line is duplicated under the
    next order number, so an aggregation can match products across consecutive visits without
    sorting or self-joining a shopper's history.
    """
    is_current_visit = F.col("shift") == 0
    shifted = fact.select(
        *VISIT_KEYS, "product_id", "reordered", F.explode(F.lit([0, 1])).alias("shift")
    )
    shifted = shifted.withColumn(
        "order_number", F.col("order_number").cast("long") + F.col("shift")
    )
    product_flags = group_by_high_cardinality(
        shifted, [*VISIT_KEYS, "product_id"], 2 * fact.count()
    ).agg(
        F.bool_or(is_current_visit).alias("bought"),
        F.bool_or(is_current_visit & (F.col("reordered") == 1)).alias("reordered"),
        F.bool_or(~is_current_visit).alias("bought_before"),
    )
    visits = product_flags.groupBy(*VISIT_KEYS).agg(
        F.count_if("bought").alias("products"),
        F.count_if("reordered").alias("reordered"),
        F.count_if(F.col("bought") & F.col("bought_before")).alias("carried_over"),
        F.bool_or("bought_before").alias("has_predecessor"),
    )
    carryover_denominator = F.sum(F.when(F.col("has_predecessor"), F.col("products")))
    return (
        visits.filter(F.col("products") > 0)
        .groupBy(F.least("order_number", F.lit(last_stage)).cast("int").alias("stage"))
        .agg(
            F.count("*").alias("visit_count"),
            F.avg("products").alias("avg_products"),
            (F.sum("reordered") / F.sum("products")).alias("reorder_share"),
            (F.sum("carried_over") / carryover_denominator).alias("carryover_share"),
        )
    )
