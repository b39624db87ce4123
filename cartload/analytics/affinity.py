"""Market basket analysis. A basket is the set of distinct products in an order, of any size."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.ratios import jaccard
from cartload.operators.cooccurrence import Baskets
from cartload.operators.graph import (
    symmetrise_edges,
    connected_components,
    weighted_pagerank,
)
from cartload.operators.itemsets import frequent_itemsets, filter_frequent_items
from cartload.operators.ranking import top_per_group
from cartload.operators.skew import lookup_join
from cartload.workspace import checkpoint_dataframe


def with_item_counts(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Add ``orders_a`` and ``orders_b``, the number of baskets containing each item of a pair."""
    num_items = item_counts.count()
    with_count_a = lookup_join(
        pairs, item_counts.toDF("a", "orders_a"), ["a"], lookup_rows=num_items
    )
    return lookup_join(
        with_count_a, item_counts.toDF("b", "orders_b"), ["b"], lookup_rows=num_items
    )


def lift(basket_count: int) -> Column:
    """Return a pair's observed count (``together``) over its expected count under independence."""
    return F.col("together") / F.col("orders_a") * basket_count / F.col("orders_b")


def _jaccard_similarity() -> Column:
    return jaccard(F.col("together"), F.col("orders_a"), F.col("orders_b"))


def association_rules(
    fact: DataFrame, min_orders: int = 3, min_confidence: float = 0.1
) -> DataFrame:
    """Return pairwise product association rules with their support, confidence and lift."""
    baskets = Baskets.of(fact, "order_id", "product_id")
    pair_counts, item_counts = baskets.counts(min_orders)
    rules = with_item_counts(symmetrise_edges(pair_counts), item_counts).select(
        F.col("a").alias("antecedent_id"),
        F.col("b").alias("consequent_id"),
        F.col("together").alias("pair_orders"),
        (F.col("together") / baskets.count).alias("support"),
        (F.col("together") / F.col("orders_a")).alias("confidence"),
        lift(baskets.count).alias("lift"),
    )
    return rules.filter(F.col("confidence") >= min_confidence)


def bought_together(fact: DataFrame, min_orders: int = 3, limit: int = 5) -> DataFrame:
    """Rank each product's top co-purchases by Jaccard similarity, which limits popularity bias."""
    pair_counts, item_counts = Baskets.of(fact, "order_id", "product_id").counts(
        min_orders
    )
    scored_pairs = with_item_counts(symmetrise_edges(pair_counts), item_counts).select(
        F.col("a").alias("product_id"),
        F.col("b").alias("companion_id"),
        F.col("together").alias("pair_orders"),
        _jaccard_similarity().alias("similarity"),
    )
    top_pairs = top_per_group(
        scored_pairs, ["product_id"], [F.desc("similarity"), "companion_id"], limit
    )
    return top_pairs.select(
        "product_id", "rank", "companion_id", "pair_orders", "similarity"
    )


def aisle_affinity(fact: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return co-occurring aisle pairs with their lift and how often ``aisle_a`` is shopped first."""
    order_aisles = fact.groupBy("order_id", "aisle_id").agg(
        F.min("add_to_cart_order").alias("place")
    )
    baskets = Baskets.of(
        order_aisles, "order_id", F.struct("aisle_id", "place"), source=fact
    )
    pair_counts = checkpoint_dataframe(
        baskets.pairs(with_self=True)
        .select("a.aisle_id", "b.aisle_id", F.col("a.place") < F.col("b.place"))
        .toDF("a", "b", "a_first")
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("together"),
            F.count_if("a_first").alias("a_first_orders"),
        )
        .filter(F.col("together") >= min_orders)
    )
    aisle_counts = pair_counts.filter(F.col("a") == F.col("b")).select("a", "together")
    return with_item_counts(
        pair_counts.filter(F.col("a") < F.col("b")), aisle_counts
    ).select(
        F.col("a").alias("aisle_a"),
        F.col("b").alias("aisle_b"),
        F.col("together").alias("pair_orders"),
        "orders_a",
        "orders_b",
        "a_first_orders",
        lift(baskets.count).alias("lift"),
    )


def frequent_pairs(
    fact: DataFrame, min_support: float = 0.005, min_orders: int = 3
) -> DataFrame:
    """Return the product pairs that appear in at least ``min_support`` of the baskets.

    Both products of a frequent pair must be frequent themselves (the Apriori property), and few
    are at any scale. Pruning the rest makes counting cheap, so ``estimated_orders`` is exact.
    """
    threshold = max(min_orders, _min_count_for_share(_basket_count(fact), min_support))
    frequent_items = filter_frequent_items(
        fact.select("order_id", "product_id"), "product_id", threshold
    )
    pairs = Baskets.of(frequent_items, "order_id", "product_id").pairs()
    pair_counts = pairs.groupBy("a", "b").count().filter(F.col("count") >= threshold)
    return pair_counts.toDF("product_id_a", "product_id_b", "estimated_orders")


def frequent_bundles(
    fact: DataFrame, min_support: float = 0.002, min_orders: int = 20
) -> DataFrame:
    """Return all frequent itemsets of two or more products."""
    basket_count = _basket_count(fact)
    threshold = max(min_orders, _min_count_for_share(basket_count, min_support))
    return frequent_itemsets(fact, "order_id", "product_id", threshold).select(
        F.array_join(F.col("itemset").cast("array<string>"), ",").alias("bundle"),
        F.size("itemset").alias("bundle_size"),
        F.col("baskets").alias("order_count"),
        (F.col("baskets") / basket_count).alias("support"),
    )


def _basket_count(fact: DataFrame) -> int:
    return fact.select("order_id").distinct().count()


def _min_count_for_share(count: int, share: float) -> int:
    """Return ``ceil(share * count)`` without floating-point error."""
    return math.ceil(Fraction(str(share)) * count)


def product_groups(
    fact: DataFrame, min_orders: int = 3, min_similarity: float = 0.1
) -> DataFrame:
    """Assign every product to its connected component in the graph of strong co-purchase edges."""
    pair_counts, item_counts = Baskets.of(fact, "order_id", "product_id").counts(
        min_orders
    )
    similar_pairs = with_item_counts(pair_counts, item_counts).filter(
        _jaccard_similarity() >= min_similarity
    )
    edges = checkpoint_dataframe(similar_pairs.select("a", "b"))

    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    degrees = symmetrise_edges(edges).groupBy("a").count().toDF("node", "links")
    connected_nodes = lookup_join(components, component_sizes, ["component"]).join(
        degrees, "node"
    )
    return item_counts.join(
        connected_nodes, F.col("item") == F.col("node"), "left"
    ).select(
        F.col("item").alias("product_id"),
        F.coalesce("component", "item").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.coalesce("links", F.lit(0)).alias("link_count"),
    )


def product_centrality(
    fact: DataFrame, min_orders: int = 3, iterations: int = 20
) -> DataFrame:
    """Compute PageRank on the product co-purchase graph, weighted by co-occurrence count."""
    edges = Baskets.of(fact, "order_id", "product_id").counts(min_orders).pairs
    return weighted_pagerank(edges, "together", iterations).withColumnRenamed(
        "node", "product_id"
    )
