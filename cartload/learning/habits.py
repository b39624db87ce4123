"""Predict reorders, days until the next visit, and churn from each shopper's visit history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.analytics.visits import purchases, visit_timeline, visits_ago
from cartload.learning.cross_fitting import (
    out_of_fold_estimate,
    out_of_fold_probability,
)
from cartload.learning.evaluation import EvaluationResult, binary_classification_metrics
from cartload.session import repartition_by_row_count

# Exponential decay: the weight of a visit relative to the next one.
DECAY_FACTOR = 0.75
MAX_GAP_DAYS = 30.0
RECENT_VISITS = 3
DAYS_PER_YEAR = 365


def predict_reorders(fact: DataFrame) -> EvaluationResult:
    """Predict the probability that each previously bought product is in a shopper's last visit.

    Features come from all earlier visits. The last visit is used only for the label.
    """
    recency = F.when(visits_ago() > 0, visits_ago())
    history = (
        repartition_by_row_count(
            purchases(fact), ["user_id", "product_id"], fact.count()
        )
        .groupBy("user_id", "product_id", (F.col("user_visits") - 1).alias("visits"))
        .agg(
            F.max(recency.isNull().cast("int")).alias("bought_last"),
            F.count(recency).alias("times"),
            F.min(recency).alias("since_last"),
            F.max(recency).alias("since_first"),
            F.sum(F.pow(F.lit(DECAY_FACTOR), recency)).alias("recent_times"),
        )
        .filter(F.col("times") > 0)
    )
    purchase_count = F.col("times")
    visit_count = F.col("visits")
    features = [
        F.log(purchase_count),
        F.log(visit_count),
        purchase_count / (visit_count + 2),
        purchase_count == 1,
        F.log("since_last"),
        F.log("since_first"),
        F.col("recent_times"),
    ]
    predictions = out_of_fold_probability(history, features, "bought_last").select(
        "user_id", "product_id", "bought_last", "probability"
    )
    return EvaluationResult(
        predictions, binary_classification_metrics(predictions, "bought_last")
    )


def predict_next_gap(fact: DataFrame, min_visits: int = 3) -> EvaluationResult:
    """Predict the gap in days before each shopper's last visit from their earlier gaps."""
    earlier_gap = F.when(visits_ago() > 0, F.col("gap"))
    weight = F.when(earlier_gap.isNotNull(), F.pow(F.lit(DECAY_FACTOR), visits_ago()))
    gap_stats = (
        visit_timeline(fact)
        .filter(F.col("user_visits") >= min_visits)
        .groupBy("user_id")
        .agg(
            F.max(F.when(visits_ago() == 0, F.col("gap"))).alias("actual_gap"),
            F.count(earlier_gap).alias("gaps"),
            F.avg(earlier_gap).alias("mean_gap"),
            F.try_divide(F.sum(weight * earlier_gap), F.sum(weight)).alias(
                "recent_gap"
            ),
        )
        .filter(F.isnotnull("actual_gap"))
    )
    # Shrink toward the population estimate for shoppers with few observed gaps.
    reliability = F.col("gaps") / (F.col("gaps") + 1)
    features = [
        reliability,
        reliability * F.col("mean_gap"),
        reliability * F.coalesce("recent_gap", "mean_gap"),
    ]
    clipped_gap = F.least(F.greatest("estimate", F.lit(0.0)), F.lit(MAX_GAP_DAYS))
    predictions = out_of_fold_estimate(
        gap_stats, features, "actual_gap", prior=MAX_GAP_DAYS / 2
    ).select("user_id", "actual_gap", clipped_gap.alias("predicted_gap"))

    actual = F.col("actual_gap")
    median = predictions.agg(F.percentile_approx(actual, 0.5)).first()[0]
    metrics = predictions.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(actual - F.col("predicted_gap"))).alias("absolute_error"),
        F.avg(F.abs(actual - median)).alias("baseline_absolute_error"),
    )
    return EvaluationResult(predictions, metrics.first().asDict())


def predict_lapsed_users(fact: DataFrame, holdout_lines: DataFrame) -> EvaluationResult:
    """Predict each shopper's probability of churning, meaning absence from ``holdout_lines``.

    ``holdout_lines`` is used only for labels. Features compare recent visits with earlier ones,
    because shoppers tend to visit less often and buy less before they churn.
    """
    is_recent = visits_ago() < RECENT_VISITS
    log_gap, log_size = F.log1p("gap"), F.log("lines")

    def recent_mean(measure: Column) -> Column:
        return F.avg(F.when(is_recent, measure))

    def change_in_mean(measure: Column) -> Column:
        return recent_mean(measure) - F.avg(F.when(~is_recent, measure))

    features = {
        "log_visits": F.log(F.count("*")),
        "days_covered": F.tanh(F.max("day") / DAYS_PER_YEAR),
        "log_days_covered": F.log1p(F.max("day")),
        "started_here": F.min("order_number") == 1,
        "has_earlier_visits": F.count("*") > RECENT_VISITS,
        "recent_gap": recent_mean(log_gap),
        "gap_change": change_in_mean(log_gap),
        "recent_size": recent_mean(log_size),
        "size_change": change_in_mean(log_size),
    }
    visits_by_user = visit_timeline(fact).groupBy("user_id")
    retained_users = (
        holdout_lines.select("user_id").distinct().withColumn("lapsed", F.lit(0))
    )
    labelled = (
        visits_by_user.agg(*[feature.alias(name) for name, feature in features.items()])
        .join(retained_users, "user_id", "left")
        .fillna({"lapsed": 1})
    )
    predictions = out_of_fold_probability(
        labelled, [F.col(name) for name in features], "lapsed"
    )
    predictions = predictions.select("user_id", "lapsed", "probability")
    return EvaluationResult(
        predictions, binary_classification_metrics(predictions, "lapsed")
    )
