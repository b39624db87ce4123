"""Impute missing departments with a classifier trained on product names.

Each token in a name votes for the departments of the labelled products that contain it, weighted
by how specific the token is to a department. The model consists only of counts, so a product's
own label can be subtracted from them to give a leave-one-out prediction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.columns import most_frequent_value
from cartload.learning.evaluation import EvaluationResult
from cartload.operators.ranking import usual_values
from cartload.operators.skew import lookup_join
from cartload.workspace import checkpoint_dataframe

# Added to every name, so the most frequent department is predicted when no other token matches.
_WILDCARD_TOKEN = ""
# Votes are scaled to integers so that their sum does not depend on the order of addition.
_VOTE_RESOLUTION = 1e12


def impute_departments(fact: DataFrame) -> EvaluationResult:
    """Return each product's most frequent name and department, and its predicted department."""
    products = checkpoint_dataframe(
        usual_values(fact, "product_id", ["product_name", "department"]).toDF(
            "product_id", "product_name", "known_department"
        )
    )
    tokens = products.select(
        "product_id",
        "known_department",
        F.explode(_tokenize_name(F.col("product_name"))).alias("word"),
    )
    token_counts = (
        tokens.filter(F.isnotnull("known_department"))
        .groupBy("word", F.col("known_department").alias("department"))
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy("word")))
    )
    support = F.col("count") - F.col("department").eqNullSafe(
        F.col("known_department")
    ).cast("int")
    total = F.col("total") - F.isnotnull("known_department").cast("int")
    predicted_departments = (
        lookup_join(tokens, token_counts, ["word"])
        .filter(support > 0)
        .groupBy("product_id", "department")
        .agg(
            F.sum(F.ceil((support / (total + 1)) ** 2 * _VOTE_RESOLUTION)).alias(
                "votes"
            )
        )
        .groupBy("product_id")
        .agg(
            most_frequent_value(F.col("department"), F.col("votes")).alias(
                "predicted_department"
            )
        )
    )
    predictions = checkpoint_dataframe(
        products.join(predicted_departments, "product_id", "left")
    )

    is_correct = F.col("predicted_department").eqNullSafe(F.col("known_department"))
    metrics = predictions.filter(F.isnotnull("known_department")).agg(
        F.count("*").alias("labelled_products"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )
    return EvaluationResult(predictions, metrics.first().asDict())


def _tokenize_name(name: Column) -> Column:
    tokens = F.split(F.lower(name), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_distinct(F.array_append(tokens, _WILDCARD_TOKEN))
