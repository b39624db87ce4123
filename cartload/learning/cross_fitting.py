"""Out-of-fold predictions from linear models, with folds grouped by shopper.

Shoppers are assigned to folds by a hash of their ID. Each fold is scored by a model trained on
the remaining folds, so every shopper gets a held-out prediction.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.workspace import run_concurrently, staged

NUM_FOLDS = 3
L2_REG_PARAM = 0.001


def out_of_fold_probability(
    df: DataFrame, features: Sequence[Column], label: str
) -> DataFrame:
    """Add ``probability``, the out-of-fold logistic regression estimate of P(``label`` = 1)."""

    def make_estimator() -> Estimator:
        return LogisticRegression(
            regParam=L2_REG_PARAM, maxIter=30, tol=1e-4, weightCol="count"
        )

    def sigmoid(margin: Column) -> Column:
        return 1 / (1 + F.exp(-margin))

    df = staged(df)
    scores = _held_out_scores(df, features, label, make_estimator, sigmoid, prior=0.5)
    return df.withColumn("probability", scores)


def out_of_fold_estimate(
    df: DataFrame, features: Sequence[Column], label: str, prior: float
) -> DataFrame:
    """Add ``estimate``, the out-of-fold ridge regression prediction of ``label``.

    Falls back to ``prior`` when there is no training data.
    """

    def make_estimator() -> Estimator:
        return LinearRegression(
            regParam=L2_REG_PARAM, solver="normal", weightCol="count"
        )

    df = staged(df)
    scores = _held_out_scores(
        df, features, label, make_estimator, lambda margin: margin, prior
    )
    return df.withColumn("estimate", scores)


def _held_out_scores(
    df: DataFrame,
    features: Sequence[Column],
    label: str,
    make_estimator: Callable[[], Estimator],
    inverse_link: Callable[[Column], Column],
    prior: float,
) -> Column:
    """Fit one model per fold and return an expression for each row's out-of-fold score."""
    inputs = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    fold = F.pmod(F.xxhash64("user_id"), F.lit(NUM_FOLDS)).cast("int")
    examples = staged(_weighted_examples(df, fold, inputs, label))
    fold_stats = (
        examples.groupBy("fold")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(F.col("label") * F.col("count")).alias("total"),
            F.array(F.min("label"), F.max("label")).alias("extremes"),
        )
        .collect()
    )

    def fit_and_score(held_out_fold: int) -> Column:
        train_stats = [stats for stats in fold_stats if stats.fold != held_out_fold]
        train_size = sum(stats.rows for stats in train_stats)
        label_extremes = {value for stats in train_stats for value in stats.extremes}
        if len(label_extremes) < 2:
            # Fitting needs two distinct labels, so fall back to the mean smoothed by the prior.
            return F.lit(
                (sum(stats.total for stats in train_stats) + prior) / (train_size + 1)
            )
        model = make_estimator().fit(examples.filter(F.col("fold") != held_out_fold))
        weights = model.coefficients.toArray().tolist()
        terms = [value * weight for value, weight in zip(inputs, weights, strict=True)]
        return inverse_link(sum(terms, F.lit(model.intercept)))

    fold_scores = run_concurrently(df.sparkSession, fit_and_score, range(NUM_FOLDS))
    return F.coalesce(
        *[F.when(fold == fold_id, score) for fold_id, score in enumerate(fold_scores)]
    )


def _weighted_examples(
    df: DataFrame, fold: Column, inputs: Sequence[Column], label: str
) -> DataFrame:
    """Collapse rows with the same fold, inputs and label into one example weighted by ``count``."""
    group_keys = {"fold": fold, "label": F.col(label), "inputs": F.array(*inputs)}
    counts = df.groupBy(*[key.alias(name) for name, key in group_keys.items()]).count()
    return counts.select(
        "fold", "label", "count", array_to_vector("inputs").alias("features")
    )
