"""Find substitutes for popular products that are out of stock.

Substitutes are bought with the same products, but rarely with each other. A product's context
vector holds its shifted positive pointwise mutual information with each co-purchased product
(Levy and Goldberg, 2014). Chance co-occurrences have zero weight, so the vectors are sparse, and
two products in an aisle are compared only if they have a co-purchased product in common.

A product is popular if it reaches a minimum share of all sales, regardless of its aisle rank, or
is among its aisle's best sellers, regardless of volume. Substitutes are listed for both groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.analytics.affinity import lift, with_item_counts
from cartload.functions.columns import most_frequent_value
from cartload.operators.cooccurrence import Baskets
from cartload.operators.graph import symmetrise_edges
from cartload.operators.ranking import top_per_group, usual_values
from cartload.operators.skew import lookup_join
from cartload.session import estimate_task_count
from cartload.workspace import staged

# Estimated popular products per aisle that share a co-purchased product. Only used to size tasks.
TYPICAL_COMPETITOR_COUNT = 20
# A similarity based on this many shared co-purchased products is shrunk by half.
CO_PURCHASE_SHRINKAGE = 10
# Score multiplier for a substitute of a different product kind.
KIND_MISMATCH_WEIGHT = 0.02


def product_substitutes(
    fact: DataFrame,
    limit: int = 5,
    top_n_per_aisle: int = 100,
    min_orders: int = 3,
    min_lift: float = 1.5,
    min_share: float = 0.0001,
) -> DataFrame:
    """Return the top substitutes from the same aisle for each popular product.

    Popular products have at least ``min_share`` of sales or rank within ``top_n_per_aisle``.

    ``context_similarity`` is the cosine similarity of the two context vectors. ``score`` discounts
    it for pairs that share few co-purchased products, for complements (pairs bought together more
    often than chance explains), for a different product kind, and for substitutes with lower
    demand. Any product with a non-empty context vector can be a substitute.
    """
    baskets = Baskets.of(fact, "order_id", "product_id")
    pair_counts, product_counts = baskets.counts(min_orders)
    popularity_threshold = min_share * (
        product_counts.agg(F.sum("baskets")).first()[0] or 0
    )

    # Subtract one standard deviation from each count to avoid overestimating lift for rare pairs.
    adjusted_lift = lift(baskets.count) * (1 - 1 / F.sqrt("together")) / min_lift
    context_vectors = staged(
        with_item_counts(symmetrise_edges(pair_counts), product_counts)
        .filter(adjusted_lift > 1)
        .select(
            F.col("a").alias("product_id"),
            F.col("orders_a").alias("orders"),
            F.col("b").alias("companion"),
            F.log(adjusted_lift).alias("weight"),
        )
    )
    co_purchase_weights = context_vectors.drop("orders").toDF(
        "substitute_id", "product_id", "attraction"
    )
    reliability = F.col("shared_companions") / (
        F.col("shared_companions") + CO_PURCHASE_SHRINKAGE
    )
    adjusted_similarity = (
        reliability
        * F.col("context_similarity")
        / F.exp(F.coalesce("attraction", F.lit(0.0)))
    )
    scored = (
        _similar_within_aisle(
            context_vectors,
            _infer_product_kinds(fact),
            top_n_per_aisle,
            popularity_threshold,
        )
        .join(co_purchase_weights, ["product_id", "substitute_id"], "left")
        .withColumn("score", adjusted_similarity * F.col("fit"))
    )
    return top_per_group(
        scored, ["product_id"], [F.desc("score"), "substitute_id"], limit
    ).select(
        "product_id",
        "rank",
        "substitute_id",
        "aisle_id",
        "shared_companions",
        "context_similarity",
        "score",
    )


def _infer_product_kinds(fact: DataFrame) -> DataFrame:
    """Return each product's aisle and ``kind``, the hash of its most aisle-typical name token."""
    products = usual_values(fact, "product_id", ["aisle_id", "product_name"])
    tokens = F.regexp_extract_all(F.lower("usual_product_name"), F.lit(r"\p{L}+"), 0)
    token_hash = F.xxhash64(F.col("word")).alias("word")
    product_tokens = products.withColumn(
        "word", F.explode_outer(F.array_distinct(tokens))
    )
    product_tokens = staged(
        product_tokens.select(
            "product_id", F.col("usual_aisle_id").alias("aisle_id"), token_hash
        )
    )
    aisle_affinity = F.col("count") ** 2 / F.sum("count").over(
        Window.partitionBy("word")
    )
    token_scores = (
        product_tokens.groupBy("word", "aisle_id")
        .count()
        .withColumn("at_home", aisle_affinity)
    )
    scored = lookup_join(
        product_tokens,
        token_scores,
        ["word", "aisle_id"],
        lookup_rows=product_tokens.count(),
    )
    kind = most_frequent_value(F.col("word"), F.col("at_home")).alias("kind")
    return scored.groupBy("product_id", "aisle_id").agg(kind)


def _similar_within_aisle(
    context_vectors: DataFrame,
    product_kinds: DataFrame,
    top_n_per_aisle: int,
    popularity_threshold: float,
) -> DataFrame:
    """Compute context cosine similarity between each popular product and others in its aisle."""
    norm = F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    products = staged(
        context_vectors.groupBy("product_id", "orders")
        .agg(norm)
        .join(product_kinds, "product_id")
    )
    best_sellers = top_per_group(
        products, ["aisle_id"], [F.desc("orders"), "product_id"], top_n_per_aisle
    )
    meets_threshold = F.col("orders") >= popularity_threshold
    popular = products.filter(meets_threshold).unionByName(
        best_sellers.filter(~meets_threshold).drop("rank")
    )
    popular = popular.withColumn(
        "demand", F.max("orders").over(Window.partitionBy("aisle_id"))
    )
    join_keys = ["aisle_id", "companion"]
    product_count = products.count()

    def build_unit_vectors(
        selected_products: DataFrame, *output_cols: str
    ) -> DataFrame:
        entries = lookup_join(
            context_vectors,
            selected_products,
            ["product_id", "orders"],
            lookup_rows=product_count,
        )
        unit_weight = F.col("weight") / F.col("norm")
        entry = F.struct(unit_weight.alias("weight"), "kind", "demand")
        return entries.select(*join_keys, "product_id", entry).toDF(
            *join_keys, *output_cols
        )

    query_vectors = staged(build_unit_vectors(popular, "product_id", "own"))
    num_partitions = estimate_task_count(
        context_vectors.sparkSession, context_vectors.count() * TYPICAL_COMPETITOR_COUNT
    )
    candidate_vectors = build_unit_vectors(
        products.withColumn("demand", F.col("orders")), "substitute_id", "other"
    )
    candidate_vectors = candidate_vectors.repartition(num_partitions, "substitute_id")
    # Round off floating-point differences from summation order, so equal products stay tied.
    cosine = F.round(F.sum(F.col("own.weight") * F.col("other.weight")), 9)
    kind_weight = F.when(F.col("own.kind") == F.col("other.kind"), 1.0).otherwise(
        KIND_MISMATCH_WEIGHT
    )
    # Normalise a substitute's sales by those of the aisle's best seller.
    relative_demand = F.col("other.demand") / F.col("own.demand")
    return (
        lookup_join(
            candidate_vectors,
            query_vectors,
            join_keys,
            lookup_rows=query_vectors.count(),
        )
        .filter(F.col("product_id") != F.col("substitute_id"))
        .groupBy("product_id", "substitute_id", "aisle_id")
        .agg(
            F.count("*").alias("shared_companions"),
            cosine.alias("context_similarity"),
            F.max(kind_weight * relative_demand).alias("fit"),
        )
    )
