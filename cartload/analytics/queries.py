"""Entry points that run each analytics query on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from cartload.analytics import affinity, audiences, cards, demand, segments, shoppers
from cartload.operators.validation import clean_lines
from cartload.sources import files
from cartload.sources.lake import overwrite_folder
from cartload.sources.tables import ORDERS_FACT, RAW_LINES
from cartload.workspace import create_scratch_dir


def avg_days_between_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of days between a shopper's orders."""
    return cards.avg_days_between_orders(ORDERS_FACT.read(spark, data_dir))


def avg_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of items per order."""
    return cards.avg_basket_size(ORDERS_FACT.read(spark, data_dir))


def loyalty_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, regular and loyal shoppers."""
    return cards.loyalty_segments(ORDERS_FACT.read(spark, data_dir))


def orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day of the week."""
    return cards.orders_by_day(ORDERS_FACT.read(spark, data_dir))


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per hour of the day."""
    return cards.orders_by_hour(ORDERS_FACT.read(spark, data_dir))


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and items per department."""
    return cards.top_departments(ORDERS_FACT.read(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 best-selling products."""
    return cards.top_products(ORDERS_FACT.read(spark, data_dir))


def product_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by reorder rate."""
    return cards.product_reorder_rate(ORDERS_FACT.read(spark, data_dir))


def aisle_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 aisles by reorder rate."""
    return cards.aisle_performance(ORDERS_FACT.read(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 product pairs by co-occurrence count."""
    return cards.product_pairs(ORDERS_FACT.read(spark, data_dir))


def basket_size_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average basket size per loyalty segment."""
    return cards.basket_size_by_segment(ORDERS_FACT.read(spark, data_dir))


def reorder_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay in days and the hour of day for each shopper's reorder reminder."""
    return shoppers.reorder_reminders(ORDERS_FACT.read(spark, data_dir))


def subscription_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shopper-product pairs that qualify for a subscription offer."""
    return shoppers.subscription_candidates(ORDERS_FACT.read(spark, data_dir))


def product_repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's repurchase interval, for setting subscription delivery frequency."""
    return shoppers.product_repurchase_interval(ORDERS_FACT.read(spark, data_dir))


def basket_trend_by_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket metrics by order number, starting from a shopper's first order."""
    return shoppers.basket_trend_by_order_number(ORDERS_FACT.read(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket size distribution per segment, for evaluating discount thresholds."""
    return segments.basket_size_distribution(ORDERS_FACT.read(spark, data_dir))


def segment_department_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's share and lift within each loyalty segment."""
    return segments.segment_department_mix(ORDERS_FACT.read(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shopper retention and drop-off by order number."""
    return segments.retention_curve(ORDERS_FACT.read(spark, data_dir))


def first_basket_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shopper retention by first-order product, for planning welcome offers."""
    return segments.first_basket_retention(ORDERS_FACT.read(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loyalty segment transitions that loading the raw zone would cause."""
    new_lines = clean_lines(RAW_LINES.read(spark, data_dir))
    return segments.segment_migration(ORDERS_FACT.read(spark, data_dir), new_lines)


def day_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand in every hour of the week, for staff planning."""
    return demand.day_hour_heatmap(ORDERS_FACT.read(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand overall, per department and per aisle, for drill-down analysis."""
    return demand.category_rollup(ORDERS_FACT.read(spark, data_dir))


def top_products_per_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 best-selling products per aisle, for prioritising stock."""
    return demand.top_products_per_aisle(ORDERS_FACT.read(spark, data_dir))


def product_stock_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC inventory classes to products by cumulative share of demand."""
    return demand.stock_classes(ORDERS_FACT.read(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nightly batches where a product far exceeded its usual sales share, e.g. on promotion."""
    return demand.demand_spikes(clean_lines(RAW_LINES.read(spark, data_dir)))


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise association rules for product bundling."""
    return affinity.association_rules(ORDERS_FACT.read(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five "bought together" recommendations for each product."""
    return affinity.bought_together(ORDERS_FACT.read(spark, data_dir))


def aisle_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aisle pairs that co-occur in orders, for store layout planning."""
    return affinity.aisle_affinity(ORDERS_FACT.read(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least 0.5% support, without counting every pair."""
    return affinity.frequent_pairs(ORDERS_FACT.read(spark, data_dir))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two or more products as bundle candidates."""
    return affinity.frequent_bundles(ORDERS_FACT.read(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of co-purchased products, for product placement."""
    return affinity.product_groups(ORDERS_FACT.read(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the co-purchase graph to identify anchor products."""
    return affinity.product_centrality(ORDERS_FACT.read(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily shopper sketches per department, then estimate daily and weekly active users."""
    sketches = audiences.daily_shopper_sketches(RAW_LINES.read(spark, data_dir))
    saved_sketches = overwrite_folder(
        sketches, files.join(create_scratch_dir(spark), "shopper_sketches")
    )
    return audiences.active_users(saved_sketches)


def approx_similar_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find look-alike shoppers whose sets of repeat products have a similarity of at least 0.5."""
    return audiences.similar_shoppers(ORDERS_FACT.read(spark, data_dir))
