"""Iterative algorithms on undirected graphs, given as edge lists with columns ``a`` and ``b``.

Every step is a join and an aggregation, and lineage is truncated with reliable checkpoints.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators import skew
from cartload.session import estimate_task_count
from cartload.workspace import cached, checkpoint_dataframe

ITERATIONS_PER_CHECKPOINT = 5


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single pass, preserving other columns."""
    forward = F.struct("a", "b")
    backward = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.select(
        F.inline(F.array(forward, backward)), *edges.drop("a", "b").columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID reachable from it.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which flatten even
    a long chain in a logarithmic number of iterations.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = checkpoint_dataframe(links.filter(F.col("a") != F.col("b")).distinct())
    while not _is_star_forest(links):
        links = checkpoint_dataframe(_small_star(_large_star(links)))
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.unionByName(roots).toDF("node", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's smaller endpoint ``b`` with the minimum node in its neighbourhood.

    The join is salted to handle skew from high-degree nodes.
    """
    parents = links.groupBy("a").agg(F.min("b")).toDF("b", "parent")
    joined = skew.salted_left_join(links, parents, "b", salt_by="a")
    return joined.select("a", F.coalesce("parent", "b").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    parents = links.groupBy("a").agg(F.min("b").alias("parent"))
    siblings = (
        links.join(parents, "a")
        .filter(F.col("b") != F.col("parent"))
        .select("b", "parent")
    )
    return parents.union(siblings).toDF("a", "b").distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = symmetrise_edges(links).groupBy("a")
    node_status = nodes.agg(
        ((F.min("b") < F.col("a")) & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def weighted_pagerank(
    edges: DataFrame, weight_col: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``link_count``, ``total_weight`` and PageRank ``score``.

    Links are partitioned once and cached. If there are few nodes, their scores are broadcast to
    avoid a shuffle; otherwise high-degree nodes are salted, and each iteration shuffles partial
    sums per node. ``edges`` is read several times, so materialize it first.
    """
    links = symmetrise_edges(edges.select("a", "b", F.col(weight_col).alias("weight")))
    # Links are symmetric, so a node's weighted in-degree equals its weighted out-degree.
    degree_aggs = [
        F.count("*").alias("link_count"),
        F.sum("weight").alias("total_weight"),
    ]
    nodes = checkpoint_dataframe(links.groupBy("a").agg(*degree_aggs))
    node_count, link_count = nodes.agg(F.count("*"), F.sum("link_count")).first()

    uniform_score = 1 / max(node_count, 1)
    nodes = nodes.withColumn("score", F.lit(uniform_score))
    score_per_weight = (F.col("score") / F.col("total_weight")).alias("per_weight")
    incoming_score = F.sum(F.col("per_weight") * F.col("weight"))
    next_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )

    task_count = estimate_task_count(edges.sparkSession, link_count or 0)
    if use_broadcast := skew.is_broadcastable(node_count):
        links = links.repartition(task_count, "b")
    else:
        salt_count = F.ceil(F.col("link_count") / skew.ROWS_PER_KEY)
        exploded_salt = F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("salt")
        salted = skew.lookup_join(links, nodes, ["a"]).withColumn(
            "salt", F.pmod(F.xxhash64("b"), salt_count)
        )
        links = salted.select(*links.columns, "salt").repartition(
            task_count, "a", "salt"
        )
    with cached(links) as cached_links:
        for iteration in range(1, iterations + 1):
            if use_broadcast:
                contribs = cached_links.join(
                    F.broadcast(nodes.select("a", score_per_weight)), "a"
                )
            else:
                salted_scores = nodes.select("a", exploded_salt, score_per_weight)
                contribs = cached_links.join(
                    salted_scores.hint("shuffle_hash"), ["a", "salt"]
                )
            nodes = (
                contribs.groupBy("b")
                .agg(*degree_aggs, next_score)
                .withColumnRenamed("b", "a")
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                nodes = checkpoint_dataframe(nodes)
    return nodes.withColumnRenamed("a", "node")
