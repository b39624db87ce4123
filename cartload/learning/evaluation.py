"""Result type and shared metrics for evaluating models on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.cumulative import (
    CumulativeAggregate,
    magnitude_block,
    with_cumulative,
)
from cartload.workspace import staged

logger = logging.getLogger(__name__)

Metrics = dict[str, float | None]


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    quality: Metrics

    def report(self, model_name: str) -> DataFrame:
        """Log the metrics and return the predictions."""
        logger.info("held-out quality of %s: %s", model_name, self.quality)
        return self.predictions


def binary_classification_metrics(
    predictions: DataFrame, label_col: str, probability_col: str = "probability"
) -> Metrics:
    """Compute ROC AUC, mean squared error, and the baseline error of always predicting the mean.

    The AUC is exact: each positive counts the negatives with a lower score, plus half of the ties.
    """
    score = F.col("score")
    counts_by_score = predictions.groupBy(F.col(probability_col).alias("score")).agg(
        F.sum(label_col).alias("positives"),
        F.sum(1 - F.col(label_col)).alias("negatives"),
    )
    cumulative_negatives = CumulativeAggregate(F.sum, F.col("negatives"))
    ranked = with_cumulative(
        staged(counts_by_score),
        [],
        [score],
        magnitude_block(score),
        so_far=cumulative_negatives,
    )
    totals = ranked.agg(
        F.sum("positives"),
        F.sum("negatives"),
        F.sum(F.col("positives") * (F.col("so_far") - F.col("negatives") / 2)),
        F.sum(F.col("positives") * (1 - score) ** 2 + F.col("negatives") * score**2),
    )
    positives, negatives, concordant_pairs, squared_error = (
        total or 0 for total in totals.first()
    )
    row_count = positives + negatives
    return {
        "rows": row_count,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives * negatives
            else None
        ),
        "squared_error": squared_error / row_count if row_count else None,
        "baseline_squared_error": (
            positives * negatives / row_count**2 if row_count else None
        ),
    }
