"""Recommend products that a shopper has not bought yet.

The model is P(product | shopper) = P(department | shopper) * P(product | department). A
shopper's department distribution comes from their purchases, shrunk toward the global one.

Within a department (the ``shelf`` column), products rank the same for all shoppers. Candidates
are therefore taken from the top of each ranking, just deep enough to allow for products already
bought. This gives the model's exact top N without scoring every shopper-product pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.learning.evaluation import EvaluationResult
from cartload.operators.cumulative import (
    CumulativeAggregate,
    with_cumulative,
    with_range_blocks,
)
from cartload.operators.skew import lookup_join
from cartload.session import estimate_task_count
from cartload.workspace import checkpoint_dataframe, staged

# Weight of the global department prior, as a pseudo-count of purchased products.
PRIOR_PRODUCTS = 50


def recommend_products(
    fact: DataFrame, holdout_lines: DataFrame, limit: int = 10
) -> EvaluationResult:
    """Recommend each shopper's top ``limit`` unpurchased products, training only on ``fact``.

    ``holdout_lines`` is used only to label recommendations as ``bought_later``. The metrics
    compare those hits with a popularity baseline that ranks products by number of buyers.
    """

    def rank_by(score_col: str) -> Column:
        rank_window = Window.partitionBy("user_id").orderBy(
            F.desc(score_col), "product_id"
        )
        return F.row_number().over(rank_window)

    ranked = _generate_candidates(fact, limit).withColumns(
        {"rank": rank_by("score"), "baseline_rank": rank_by("buyers")}
    )
    holdout_purchases = holdout_lines.select("user_id", "product_id").distinct()
    labelled = staged(
        ranked.filter(F.least("rank", "baseline_rank") <= limit)
        .join(
            holdout_purchases.withColumn("bought_later", F.lit(True)),
            holdout_purchases.columns,
            "left",
        )
        .fillna({"bought_later": False})
    )
    is_hit = F.col("bought_later")
    metrics = labelled.agg(
        F.count_if(is_hit & (F.col("rank") <= limit)).alias("hits"),
        F.count_if(is_hit & (F.col("baseline_rank") <= limit)).alias("baseline_hits"),
    )
    top_ranked = labelled.filter(F.col("rank") <= limit)
    predictions = top_ranked.select("user_id", "rank", "product_id", "score", is_hit)
    return EvaluationResult(predictions, metrics.first().asDict())


def _generate_candidates(fact: DataFrame, limit: int) -> DataFrame:
    """Return new products per shopper, covering the top ``limit`` by ``score`` and ``buyers``."""
    purchases = staged(
        fact.groupBy("user_id", "product_id").agg(F.min("department_id").alias("shelf"))
    )
    products = checkpoint_dataframe(
        purchases.groupBy("product_id").agg(
            F.min("shelf").alias("shelf"), F.count("*").alias("buyers")
        )
    )
    totals = products.agg(F.count("*"), F.coalesce(F.sum("buyers"), F.lit(1)))
    product_count, purchase_count = totals.first()
    popularity = F.col("buyers") / purchase_count
    department_shares = products.groupBy("shelf").agg(
        (F.sum("buyers") / purchase_count).alias("share")
    )
    num_partitions = estimate_task_count(fact.sparkSession, purchase_count * limit)

    enriched_purchases = lookup_join(
        purchases.drop("shelf"), products, ["product_id"], lookup_rows=product_count
    )
    max_rank = F.least(F.col("owned") + limit, F.lit(product_count))
    ranks = F.explode(F.sequence(F.lit(1), max_rank))
    candidate_ranks = _shopper_department_boosts(
        enriched_purchases, department_shares, num_partitions
    ).withColumn("place", ranks)
    join_keys = ["overall", "shelf", "place"]
    candidates = lookup_join(
        candidate_ranks,
        _rank_by_popularity(products),
        join_keys,
        lookup_rows=2 * product_count,
    ).select(
        "user_id", "product_id", "buyers", (popularity * F.col("boost")).alias("score")
    )
    return (
        candidates.unionByName(
            purchases.select("user_id", "product_id"), allowMissingColumns=True
        )
        .repartition(num_partitions, "user_id", "product_id")
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.max("buyers").alias("buyers"),
            F.bool_or(F.isnull("score")).alias("bought"),
        )
        .filter(~F.col("bought"))
    )


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Add each product's rank by buyer count as ``place``, both per department and overall."""
    sort_order = [F.desc("buyers"), "product_id"]
    is_overall = F.explode(F.lit([False, True]))
    scoped_products = with_range_blocks(products, sort_order).withColumn(
        "overall", is_overall
    )
    return with_cumulative(
        scoped_products.withColumn(
            "shelf", F.when(F.col("overall"), 0).otherwise(F.col("shelf"))
        ),
        keys=["overall", "shelf"],
        order_by=sort_order,
        block=F.col("block"),
        place=CumulativeAggregate(F.sum, F.lit(1)),
    )


def _shopper_department_boosts(
    purchases: DataFrame, department_shares: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the ``owned`` product count and popularity ``boost`` per shopper and department.

    An extra ``overall`` row covers the departments that the shopper has never bought from.
    """

    def build_boost_struct(
        is_overall: bool, department: Column, owned_count: Column, scaled_count: Column
    ) -> Column:
        boost = (scaled_count + PRIOR_PRODUCTS) / (F.col("total") + PRIOR_PRODUCTS)
        fields = {
            "overall": F.lit(is_overall),
            "shelf": department,
            "owned": owned_count,
            "boost": boost,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    user_window = Window.partitionBy("user_id")
    department_counts = (
        purchases.groupBy("user_id", "shelf")
        .count()
        .join(department_shares, "shelf")
        .repartition(num_partitions, "user_id")
        .withColumn("total", F.sum("count").over(user_window))
        .withColumn("first", F.min("shelf").over(user_window))
    )
    department_boost = build_boost_struct(
        False, F.col("shelf"), F.col("count"), F.col("count") / F.col("share")
    )
    overall_boost = build_boost_struct(True, F.lit(0), F.col("total"), F.lit(0.0))
    boosts = F.when(
        F.col("shelf") == F.col("first"), F.array(department_boost, overall_boost)
    ).otherwise(F.array(department_boost))
    return department_counts.select("user_id", F.inline(boosts))
