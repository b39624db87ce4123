"""Queries that train the models on a data directory's tables and log their held-out metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.learning import (
    clusters,
    departments,
    forecast,
    habits,
    recommendations,
    substitutes,
)
from cartload.sources.tables import ORDERS_FACT, RAW_LINES

logger = logging.getLogger(__name__)


def predict_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which products each shopper will order again, for reorder prompts."""
    return habits.predict_reorders(ORDERS_FACT.read(spark, data_dir)).report("reorders")


def predict_next_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days until each shopper's next order, for scheduling reminders."""
    return habits.predict_next_gap(ORDERS_FACT.read(spark, data_dir)).report("next gap")


def predict_lapsed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which shoppers are about to churn, for targeting loyalty rewards."""
    fact = ORDERS_FACT.read(spark, data_dir)
    holdout_lines = RAW_LINES.read(spark, data_dir)
    return habits.predict_lapsed_users(fact, holdout_lines).report("lapsed shoppers")


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each shopper, for personalised offers."""
    fact = ORDERS_FACT.read(spark, data_dir)
    holdout_lines = RAW_LINES.read(spark, data_dir)
    return recommendations.recommend_products(fact, holdout_lines).report(
        "recommendations"
    )


def shopper_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into eight segments by purchases, to complement the loyalty segments."""
    clustering = clusters.cluster_shoppers(ORDERS_FACT.read(spark, data_dir))
    profile = F.sort_array(
        F.collect_list(F.struct("department_id", F.round("mean_share", 3)))
    )
    summaries = clustering.profiles.groupBy("cluster_id", "cluster_size").agg(profile)
    for cluster_id, size, shares in sorted(summaries.collect()):
        logger.info(
            "cluster %d has %d shoppers, mean shares %s", cluster_id, size, dict(shares)
        )
    return clustering.shoppers


def impute_missing_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a department for every product from its name alone."""
    return departments.impute_departments(ORDERS_FACT.read(spark, data_dir)).report(
        "departments"
    )


def forecast_department_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of daily demand per department, for inventory and staff planning."""
    return forecast.forecast_department_demand(RAW_LINES.read(spark, data_dir)).report(
        "demand"
    )


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five substitutes to offer when a popular product is out of stock."""
    return substitutes.product_substitutes(ORDERS_FACT.read(spark, data_dir))
