"""Cross-row consistency checks for conflicts that row-level validation cannot detect."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.columns import bit
from cartload.functions.ratios import rounded_percent
from cartload.operators.skew import group_by_high_cardinality
from cartload.schemas import DAYS_SINCE_PRIOR
from cartload.session import repartition_by_row_count

HEADER_FIELDS = (
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    DAYS_SINCE_PRIOR,
)
FLAGS = (
    "conflicting_header",
    "repeated_product",
    "broken_positions",
    "impossible_first_order",
)

_POSITIONS_PER_MASK = 64


def find_inconsistent_orders(fact_df: DataFrame) -> DataFrame:
    """Return the orders that fail at least one consistency check, with one flag per check."""
    products = fact_df.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("products")
    )
    orders = _check_headers_and_positions(fact_df).join(products, "order_id")
    flagged_df = orders.withColumn(
        "repeated_product", F.col("products") < F.col("line_count")
    )
    any_flag = reduce(operator.or_, map(F.col, FLAGS))
    return flagged_df.filter(any_flag).select("order_id", "line_count", *FLAGS)


def _check_headers_and_positions(fact_df: DataFrame) -> DataFrame:
    """Run every consistency check except the one for duplicate products.

    Cart positions are encoded as bitmasks, so most orders are shuffled as a single row.
    """
    position = F.col("add_to_cart_order")
    has_history = (F.col("reordered") == 1) | F.isnotnull(DAYS_SINCE_PRIOR)
    position_buckets = fact_df.groupBy(
        "order_id", F.floor(position / _POSITIONS_PER_MASK)
    ).agg(
        F.count("*").alias("lines"),
        F.count(DAYS_SINCE_PRIOR).alias("gaps"),
        F.bit_count(F.bit_or(bit(position))).alias("places"),
        F.max(position).alias("last_place"),
        F.bool_or((F.col("order_number") == 1) & has_history).alias("impossible"),
        *[F.min(name).alias(f"low_{name}") for name in HEADER_FIELDS],
        *[F.max(name).alias(f"high_{name}") for name in HEADER_FIELDS],
    )

    lines, gaps = F.sum("lines"), F.sum("gaps")
    conflicts = [
        ~F.min(f"low_{name}").eqNullSafe(F.max(f"high_{name}"))
        for name in HEADER_FIELDS
    ]
    return position_buckets.groupBy("order_id").agg(
        lines.alias("line_count"),
        reduce(operator.or_, conflicts, (gaps > 0) & (gaps < lines)).alias(
            "conflicting_header"
        ),
        # Validated positions start at 1, so none is missing iff the max equals the distinct count.
        (F.max("last_place") != F.sum("places")).alias("broken_positions"),
        F.bool_or("impossible").alias("impossible_first_order"),
    )


def reorder_flag_audit(fact_df: DataFrame) -> DataFrame:
    """Compare the source's ``reordered`` flag with users' purchase histories, per product.

    A flag of 0 is a ``missed_reorder`` if the user bought the product at a lower order number.
    A flag of 1 on their first purchase of it is only unconfirmed: the history may be incomplete.
    """
    keys = ["user_id", "product_id"]
    line_count = fact_df.count()
    flags = fact_df.select(*keys, "order_number", "reordered")
    purchases = group_by_high_cardinality(
        flags, [*keys, "order_number"], line_count
    ).agg(F.count("*").alias("lines"), F.sum("reordered").alias("flagged"))
    unflagged = F.col("lines") - F.col("flagged")
    histories = repartition_by_row_count(purchases, keys, line_count)
    user_product_stats = histories.groupBy(*keys).agg(
        F.sum("lines").alias("lines"),
        F.sum("flagged").alias("flagged"),
        (F.sum(unflagged) - F.min_by(unflagged, "order_number")).alias("missed"),
        F.min_by("flagged", "order_number").alias("unconfirmed"),
    )
    lines = F.sum("lines")
    flagged = F.sum("flagged")
    missed = F.sum("missed")
    return user_product_stats.groupBy("product_id").agg(
        lines.alias("line_count"),
        flagged.alias("flagged_reorders"),
        missed.alias("missed_reorders"),
        F.sum("unconfirmed").alias("unconfirmed_reorders"),
        rounded_percent(flagged, lines).alias("reported_rate_pct"),
        rounded_percent(flagged + missed, lines).alias("corrected_rate_pct"),
    )
