"""Frequent itemset mining by pattern growth, with one Spark job per itemset size.

Each intermediate row holds an itemset found in a basket (the prefix) and the later items of that
basket that could extend it (the suffix). Infrequent extensions of a prefix are pruned, so the rows
shrink quickly, and no task has to hold an FP-tree of all baskets that contain a popular item.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.skew import lookup_join
from cartload.session import estimate_task_count
from cartload.workspace import MaterializedTable, checkpoint_dataframe


def frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, min_count: int
) -> DataFrame:
    """Find the itemsets of two or more items that appear in at least ``min_count`` baskets.

    Returns each sorted ``itemset`` with its support count in ``baskets``.
    ``df`` is read several times, so materialize it first.
    """
    frequent = filter_frequent_items(
        df.select(basket_col, item_col), item_col, min_count
    )
    # Only frequent items are collected, so the arrays stay small even for large baskets.
    baskets = frequent.groupBy(basket_col).agg(
        F.sort_array(F.collect_set(item_col)).alias("rest")
    )
    partitioned = baskets.repartition(
        estimate_task_count(df.sparkSession, df.count()), basket_col
    )
    candidates = partitioned.select(F.slice("rest", 1, 0).alias("prefix"), "rest")

    levels, previous_table = [], None
    while True:
        current_table = MaterializedTable(candidates.filter(F.size("rest") > 1))
        if previous_table:
            previous_table.discard()
        extended = _extend_prefixes(current_table.rows)
        previous_table = current_table
        extensions = extended.select("prefix", F.explode("rest").alias("item"))
        counts = extensions.groupBy("prefix", "item").count()
        level = checkpoint_dataframe(counts.filter(F.col("count") >= min_count))
        levels.append(level)
        itemset_count = level.count()
        if itemset_count < 2:
            current_table.discard()
            break
        frequent_extensions = level.groupBy("prefix").agg(
            F.collect_list("item").alias("allowed")
        )
        pruned_suffix = F.filter("rest", lambda item: F.array_contains("allowed", item))
        extendable = lookup_join(
            extended, frequent_extensions, ["prefix"], lookup_rows=itemset_count
        )
        candidates = extendable.select("prefix", pruned_suffix.alias("rest"))
    return reduce(DataFrame.unionByName, levels).select(
        F.array_append("prefix", F.col("item")).alias("itemset"),
        F.col("count").alias("baskets"),
    )


def filter_frequent_items(df: DataFrame, item_col: str, min_count: int) -> DataFrame:
    """Drop items with fewer than ``min_count`` rows, as no frequent itemset can contain them."""
    counts = df.groupBy(item_col).count()
    frequent = checkpoint_dataframe(
        counts.filter(F.col("count") >= min_count).select(item_col)
    )
    return lookup_join(df, frequent, [item_col], "left_semi", frequent.count())


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Extend the prefix by each suffix item but the last, keeping later items as the new suffix."""
    all_but_last = F.slice("rest", 1, F.size("rest") - 1)
    exploded = candidates.select("*", F.posexplode(all_but_last).alias("place", "item"))
    return exploded.select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
    )
