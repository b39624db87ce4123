"""Shopper segmentation by k-means clustering on each shopper's share of lines per department."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cartload.operators.skew import lookup_join
from cartload.schemas import struct_of
from cartload.workspace import checkpoint_dataframe, staged

_FEATURES_SCHEMA = struct_of(user_id=LongType(), features=VectorUDT())


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments and per-cluster profiles.

    Attributes:
        shoppers: Each shopper's line count, cluster and squared distance to the centroid.
        profiles: Cluster size and mean shopper share, per cluster and department.
    """

    shoppers: DataFrame
    profiles: DataFrame


def cluster_shoppers(
    fact: DataFrame, num_clusters: int = 8, seed: int = 0
) -> ClusteringResult:
    """Cluster shoppers by k-means on department shares. Identical shares get the same cluster."""
    line_count = F.sum("count").over(Window.partitionBy("user_id"))
    shares = staged(
        fact.groupBy("user_id", "department_id")
        .count()
        .withColumns({"line_count": line_count, "share": F.col("count") / line_count})
    )
    clustered_shares = staged(
        shares.join(_assign_clusters(shares, num_clusters, seed), "user_id")
    )

    # Each shopper's shares sum to 1, so a cluster's shares sum to its size.
    cluster_size = F.round(F.sum("shares").over(Window.partitionBy("cluster_id"))).cast(
        "long"
    )
    profiles = checkpoint_dataframe(
        clustered_shares.groupBy("cluster_id", "department_id")
        .agg(F.sum("share").alias("shares"))
        .withColumns(
            {"cluster_size": cluster_size, "mean_share": F.col("shares") / cluster_size}
        )
        .drop("shares")
    )
    return ClusteringResult(_centroid_distances(clustered_shares, profiles), profiles)


def _assign_clusters(shares: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign a ``cluster_id`` to each ``user_id``, using one feature per department."""
    # A single partition is safe: the index is as long as one centroid, which k-means holds in memory.
    dimension = (
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("department_id")) - 1
    )
    feature_index = staged(
        shares.select("department_id").distinct().withColumn("dimension", dimension)
    )
    if (num_features := feature_index.count()) < 2:
        return shares.select("user_id", F.lit(0).alias("cluster_id"))

    entries = F.sort_array(F.collect_list(F.struct("dimension", "share")))
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(num_features).alias("size"),
        entries.dimension.alias("indices"),
        entries.share.alias("values"),
    )
    indexed = lookup_join(
        shares, feature_index, ["department_id"], lookup_rows=num_features
    )
    # The struct matches the Parquet layout of a sparse vector, so it reads back as a VectorUDT.
    features = staged(
        indexed.groupBy("user_id").agg(sparse_vector.alias("features")),
        _FEATURES_SCHEMA,
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=25, tol=1e-3, predictionCol="cluster_id"
    )
    return k_means.fit(features).transform(features).drop("features")


def _centroid_distances(clustered_shares: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each shopper's squared distance to their cluster centroid.

    Starts from the centroid's squared norm and adjusts for the shopper's non-zero shares.
    """
    share = F.col("share")
    mean_share = F.col("mean_share")
    squared_norm = F.sum(mean_share**2).over(Window.partitionBy("cluster_id"))
    centroids = profiles.withColumn("from_nothing", squared_norm)
    squared_distance = F.max("from_nothing") + F.sum(
        (share - mean_share) ** 2 - mean_share**2
    )
    return (
        lookup_join(
            clustered_shares,
            centroids,
            ["cluster_id", "department_id"],
            lookup_rows=profiles.count(),
        )
        .groupBy("user_id", "line_count", "cluster_id")
        .agg(F.greatest(squared_distance, F.lit(0.0)).alias("squared_distance"))
    )
