"""Demand analytics by time slot, department, aisle and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.ratios import rounded_percent
from cartload.operators.cumulative import (
    UNBOUNDED_FRAME,
    CumulativeAggregate,
    with_cumulative,
    with_range_blocks,
)
from cartload.operators.ranking import top_per_group
from cartload.operators.skew import lookup_join
from cartload.workspace import checkpoint_dataframe, staged

DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24


def day_hour_heatmap(fact: DataFrame) -> DataFrame:
    """Count orders, shoppers and lines for all 168 hours of the week, and flag each day's peak."""
    slot_cols = ["order_dow", "order_hour_of_day"]
    demand = fact.groupBy(*slot_cols).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("total_users"),
        F.count("*").alias("total_items"),
    )
    all_slots = fact.sparkSession.range(
        0, DAYS_PER_WEEK * HOURS_PER_DAY, numPartitions=1
    ).select(
        (F.col("id") / HOURS_PER_DAY).cast("int").alias("order_dow"),
        (F.col("id") % HOURS_PER_DAY).cast("int").alias("order_hour_of_day"),
    )
    orders = F.col("total_orders")
    is_peak = (orders > 0) & (
        orders == F.max(orders).over(Window.partitionBy("order_dow"))
    )
    return (
        all_slots.join(demand, slot_cols, "left")
        .fillna(0)
        .withColumn("is_day_peak", is_peak)
    )


def category_rollup(fact: DataFrame) -> DataFrame:
    """Roll up lines, distinct orders and shoppers, and reorder rate by aisle, department and total.

    Lines are pre-aggregated per (order, aisle) and per (shopper, aisle). Flagging the first row of
    each order or shopper, per department and overall, makes the distinct counts additive. The
    rollup therefore only has to expand aisle-level aggregates across the three levels.
    """
    category_cols = ["department", "aisle"]
    entity_cols = ["is_user", "visitor"]
    exploded_ids = F.posexplode(F.array("order_id", "user_id")).alias(*entity_cols)
    entity_aisles = (
        fact.select(*category_cols, "reordered", exploded_ids)
        .groupBy(*entity_cols, *category_cols)
        .agg(F.count("*").alias("lines"), F.sum("reordered").alias("reorders"))
    )
    entity_window = Window.partitionBy(*entity_cols).orderBy("department")
    previous_department = F.lag(F.struct("department")).over(entity_window)
    first_row_flags = {
        "aisle": F.lit(True),
        "department": ~F.col("previous").eqNullSafe(F.struct("department")),
        "total": F.isnull("previous"),
    }
    aisle_totals = (
        entity_aisles.withColumn("previous", previous_department)
        .groupBy("is_user", *category_cols)
        .agg(
            *[F.sum(name).alias(name) for name in ("lines", "reorders")],
            *[
                F.count_if(is_first).alias(f"new_to_{level}")
                for level, is_first in first_row_flags.items()
            ],
        )
    )
    level = F.lit(list(first_row_flags))[F.grouping("department") + F.grouping("aisle")]

    def count_distinct_entities(is_user: int) -> Column:
        matches_type = F.col("is_user") == is_user
        sums = {
            name: F.sum(F.when(matches_type, F.col(f"new_to_{name}")))
            for name in first_row_flags
        }
        return F.coalesce(
            *[F.when(level == name, total) for name, total in sums.items()]
        )

    # posexplode emits each line twice, once for its order and once for its shopper.
    totals = aisle_totals.rollup(*category_cols).agg(
        level.alias("level"),
        F.sum(F.col("lines") * F.col("is_user")).alias("total_items"),
        count_distinct_entities(0).alias("total_orders"),
        count_distinct_entities(1).alias("total_users"),
        rounded_percent(F.sum("reorders"), F.sum("lines")).alias("reorder_rate_pct"),
    )
    return totals.select("level", *totals.drop("level").columns)


def top_products_per_aisle(fact: DataFrame, limit: int = 20) -> DataFrame:
    """Return each aisle's best sellers with their cumulative share of the aisle's lines."""
    sales = fact.groupBy("aisle_id", "product_id").agg(
        F.count("*").alias("total_purchases")
    )
    aisle_totals = sales.groupBy("aisle_id").agg(
        F.sum("total_purchases").alias("aisle_lines")
    )
    top_products = top_per_group(
        sales, ["aisle_id"], [F.desc("total_purchases"), "product_id"], limit
    )
    running_total = F.sum("total_purchases").over(
        Window.partitionBy("aisle_id").orderBy("rank")
    )
    return top_products.join(aisle_totals, "aisle_id").select(
        "aisle_id",
        "rank",
        "product_id",
        "total_purchases",
        (running_total / F.col("aisle_lines")).alias("cumulative_share"),
    )


def stock_classes(
    fact: DataFrame, share_a: float = 0.8, share_b: float = 0.95
) -> DataFrame:
    """Rank all products by line count and assign ABC classes by cumulative share of demand.

    Class A is the smallest set of best sellers that covers ``share_a`` of all lines. Classes A and
    B together cover ``share_b``.
    """
    line_count = F.col("total_purchases")
    running_total = F.col("covered")
    sales = fact.groupBy("product_id").agg(F.count("*").alias("total_purchases"))
    sort_order = [line_count.desc(), "product_id"]
    ranked = with_cumulative(
        with_range_blocks(sales, sort_order),
        keys=[],
        order_by=sort_order,
        block=F.col("block"),
        rank=CumulativeAggregate(F.sum, F.lit(1)),
        covered=CumulativeAggregate(F.sum, line_count),
        all_lines=CumulativeAggregate(F.sum, line_count, UNBOUNDED_FRAME),
    )
    preceding_share = (running_total - line_count) / F.col("all_lines")
    stock_class = (
        F.when(preceding_share < share_a, "A")
        .when(preceding_share < share_b, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "rank",
        line_count,
        (running_total / F.col("all_lines")).alias("cumulative_share"),
        stock_class.alias("stock_class"),
    )


def demand_spikes(
    lines: DataFrame,
    min_orders: int = 8,
    min_lift: float = 2.0,
    min_z_score: float = 5.0,
) -> DataFrame:
    """Detect products that sold far more in one batch than in the others, e.g. during a promotion.

    A product counts once per order. Its expected share of a batch is its share of all other
    batches, with add-one smoothing so that a new product has a non-zero expected count.
    ``deviations`` is the z-score of the observed count under a Poisson model.
    """
    by_batch_product = lines.groupBy("batch_id", "product_id")
    sales = staged(by_batch_product.agg(F.count_distinct("order_id").alias("orders")))
    batch_totals = checkpoint_dataframe(
        sales.groupBy("batch_id").agg(F.sum("orders").alias("batch_total"))
    )
    batch_count, grand_total = batch_totals.agg(
        F.count("*"), F.sum("batch_total")
    ).first()

    observed = F.col("orders")
    expected = F.col("expected_orders")
    product_total = F.sum(observed).over(Window.partitionBy("product_id"))
    candidates = sales.withColumn("elsewhere", product_total - observed).filter(
        observed >= min_orders
    )
    baseline_share = F.try_divide(
        F.col("elsewhere") + 1, F.lit(grand_total) - F.col("batch_total")
    )
    return (
        lookup_join(candidates, batch_totals, ["batch_id"], lookup_rows=batch_count)
        .withColumn("expected_orders", baseline_share * F.col("batch_total"))
        .select("batch_id", "product_id", observed, expected)
        .withColumn("lift", observed / expected)
        .withColumn("deviations", (observed - expected) / F.sqrt(expected))
        .filter((F.col("lift") >= min_lift) & (F.col("deviations") >= min_z_score))
    )
