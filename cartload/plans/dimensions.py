"""Publish the wide fact table as keyed tables of orders, items, products, aisles and departments.

Lines with the same key may have conflicting attributes. Each key is deduplicated to its most
frequent combination of values, so that it has exactly one name, aisle or user.
"""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.columns import most_frequent_value
from cartload.operators.skew import lookup_join
from cartload.schemas import ORDER_TYPES, SOURCE_FIELDS
from cartload.sources.lake import Lake
from cartload.sources.warehouse import publish_table, read_table
from cartload.workspace import run_concurrently, scratch_scope, staged

logger = logging.getLogger(__name__)

ITEMS = "items"
ITEM_KEY = ("order_id", "product_id")


class Dimension(NamedTuple):
    """A dimension's primary key, attribute columns in tie-break order, and referencing table."""

    key: str
    values: tuple[str, ...]
    referrer: str


DIMENSIONS = {
    "products": Dimension("product_id", ("product_name", "aisle_id"), ITEMS),
    "aisles": Dimension("aisle_id", ("aisle", "department_id"), "products"),
    "departments": Dimension("department_id", ("department",), "aisles"),
    "orders": Dimension("order_id", tuple(ORDER_TYPES)[1:], ITEMS),
}


class KeyIntegrityError(RuntimeError):
    """Raised when a table has a duplicate primary key or an orphaned foreign key."""


@scratch_scope()
def publish_model(fact: DataFrame, lake: Lake, database: str) -> dict[str, int]:
    """Replace the five tables in ``database``, and return their row counts.

    All keys are verified first, so an integrity failure leaves the existing tables unchanged.
    """
    product_cols = [
        "product_id",
        "product_name",
        "aisle_id",
        "aisle",
        "department_id",
        "department",
    ]
    product_counts = staged(fact.groupBy(*product_cols).count())
    order_counts = fact.groupBy(*ORDER_TYPES).count()
    tables = {
        name: staged(
            _most_frequent_per_key(
                order_counts if name == "orders" else product_counts, dimension
            )
        )
        for name, dimension in DIMENSIONS.items()
    }
    tables[ITEMS] = staged(
        fact.groupBy(*ITEM_KEY).agg(
            F.min("add_to_cart_order").alias("add_to_cart_order"),
            F.max("reordered").alias("reordered"),
            F.count("*").alias("line_count"),
        )
    )
    verify_keys(tables)

    def publish(name: str) -> tuple[str, int]:
        return name, publish_table(tables[name], f"{database}.{name}", lake.warehouse)

    counts = dict(run_concurrently(fact.sparkSession, publish, tables))
    logger.info("published the model in %s: %s", database, counts)
    return counts


def verify_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``KeyIntegrityError`` on duplicate primary keys or orphaned foreign keys."""

    def count_violations(name: str) -> int:
        key = [DIMENSIONS[name].key] if name in DIMENSIONS else ITEM_KEY
        key_rows = tables[name].select(*key, F.lit(1).alias("stored"))
        if name in DIMENSIONS:
            key_rows = key_rows.union(
                tables[DIMENSIONS[name].referrer].select(*key, F.lit(0))
            )
        return (
            key_rows.groupBy(*key)
            .agg(F.sum("stored").alias("stored"))
            .filter("stored <> 1")
            .count()
        )

    violations = dict(
        zip(
            tables,
            run_concurrently(tables[ITEMS].sparkSession, count_violations, tables),
            strict=True,
        )
    )
    if any(violations.values()):
        raise KeyIntegrityError(
            f"keys that are repeated or absent, by table: {violations}"
        )


def read_items(spark: SparkSession, lake: Lake, database: str) -> DataFrame:
    """Read the items table joined to its order, product, aisle and department dimensions."""
    items = read_table(spark, f"{database}.{ITEMS}", lake.warehouse)
    for name in ("orders", "products", "aisles", "departments"):
        table = read_table(spark, f"{database}.{name}", lake.warehouse)
        items = lookup_join(
            items, table, [DIMENSIONS[name].key], lookup_rows=table.count()
        )
    return items.select(*SOURCE_FIELDS, "line_count")


def _most_frequent_per_key(counts: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each key's most frequent attribute combination. Ties break ascending, nulls last."""
    key, attributes, _ = dimension
    sort_key = F.struct(
        *[part for name in attributes for part in (F.isnull(name), name)]
    )
    combinations = counts.groupBy(key, *attributes).agg(F.sum("count").alias("count"))
    modes = combinations.groupBy(key).agg(
        most_frequent_value(sort_key, F.col("count")).alias("usual")
    )
    return modes.select(key, *[f"usual.{name}" for name in attributes])
