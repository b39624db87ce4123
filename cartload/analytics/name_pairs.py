"""Exact top-k product name pairs, using upper-bound pruning to avoid counting every pair.

Each name gets an upper bound on the count of any pair that contains it. The first pass counts
pairs among the names with the highest bounds. Its k-th count is a lower bound on the true k-th
count, so any name whose upper bound is below that threshold can safely be pruned. If names
outside the initial candidates remain, a second pass counts pairs among all remaining names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.cooccurrence import Baskets
from cartload.operators.skew import lookup_join
from cartload.workspace import checkpoint_dataframe, staged

FIRST_CHOICE = 256


def top_name_pairs(fact: DataFrame, min_count: int, limit: int) -> DataFrame:
    """Return the top name pairs, counting pairs of lines for different products in the same order.

    ``product_a`` is the name on the line with the lower product id. Duplicate lines multiply counts.
    """
    lines = fact.select("order_id", "product_id", "product_name").withColumn(
        "name_code", F.xxhash64("product_name")
    )
    upper_bounds = checkpoint_dataframe(_pair_count_upper_bounds(lines))

    def rank_candidate_pairs(candidates: DataFrame, candidate_count: int) -> DataFrame:
        candidate_lines = lookup_join(
            lines, candidates, ["name_code"], "left_semi", candidate_count
        )
        return _rank_pairs(staged(candidate_lines.drop("name_code")), min_count, limit)

    initial_candidates = upper_bounds.orderBy(F.desc("ceiling"), "name_code").limit(
        FIRST_CHOICE
    )
    ranking = checkpoint_dataframe(
        rank_candidate_pairs(initial_candidates, FIRST_CHOICE)
    )
    counts = [row.co_occurrence for row in ranking.take(limit)]
    threshold = min(counts, default=min_count) if len(counts) == limit else min_count

    remaining_candidates = upper_bounds.filter(F.col("ceiling") >= threshold)
    if (candidate_count := remaining_candidates.count()) > FIRST_CHOICE:
        return rank_candidate_pairs(remaining_candidates, candidate_count)
    return ranking.orderBy(*_pair_sort_order()).limit(limit)


def _pair_count_upper_bounds(lines: DataFrame) -> DataFrame:
    """Bound each name's pair count by assuming it pairs with each order's most frequent name.

    Each window partition has one row per name, regardless of the order's line count. Names are
    shuffled as hashes: a collision sums two upper bounds, which is still a valid bound for both.
    """
    name_counts = lines.groupBy("order_id", "name_code").count()
    max_count = F.max("count").over(Window.partitionBy("order_id")).cast("double")
    order_bounds = name_counts.withColumn("pairs", F.col("count") * max_count)
    return order_bounds.groupBy("name_code").agg(F.sum("pairs").alias("ceiling"))


def _rank_pairs(lines: DataFrame, min_count: int, limit: int) -> DataFrame:
    product_counts = lines.groupBy("order_id", "product_id", "product_name").count()
    item = F.struct("product_id", "product_name", "count")
    return (
        Baskets.of(product_counts, "order_id", item, source=lines)
        .pairs()
        .filter(F.col("a.product_id") < F.col("b.product_id"))
        .groupBy(
            F.col("a.product_name").alias("product_a"),
            F.col("b.product_name").alias("product_b"),
        )
        .agg(F.sum(F.col("a.count") * F.col("b.count")).alias("co_occurrence"))
        .filter(F.col("co_occurrence") >= min_count)
        .orderBy(*_pair_sort_order())
        .limit(limit)
    )


def _pair_sort_order() -> list[Column]:
    return [F.desc("co_occurrence"), F.asc("product_a"), F.asc("product_b")]
