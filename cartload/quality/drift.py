"""Data drift detection across batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.columns import most_frequent_value
from cartload.operators.cumulative import (
    UNBOUNDED_FRAME,
    CumulativeAggregate,
    with_cumulative,
    with_range_blocks,
)
from cartload.workspace import checkpoint_dataframe

DRIFT_COLUMNS = ("department", "aisle", "order_hour_of_day", "reordered")
TRACKED_ATTRIBUTES = ("product_name", "aisle_id", "department_id")


def batch_drift(lines: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Compute the total variation distance from the full dataset, per batch and categorical column.

    Categories missing from a batch are handled without a batch-by-category cross join. Their
    combined share is the complement of the present categories' overall share, and the largest
    of them is the first rank that the batch skips in the overall frequency ranking.
    """
    string_cols = [F.col(name).cast("string") for name in columns]
    counts = checkpoint_dataframe(
        lines.groupBy("batch_id", *columns)
        .count()
        .unpivot(["batch_id", "count"], string_cols, "column_name", "value")
        .groupBy("batch_id", F.struct("column_name", "value").alias("category"))
        .agg(F.sum("count").alias("lines"))
    )
    categories = _rank_categories(counts)

    batch_window = Window.partitionBy("batch_id", "column_name")
    share_diff = F.abs(
        F.col("lines") / F.sum("lines").over(batch_window) - F.col("overall_share")
    )
    is_contiguous = F.row_number().over(batch_window.orderBy("rank")) == F.col("rank")
    batch_stats = (
        counts.join(categories, "category")
        .withColumns({"shift": share_diff, "nothing_skipped": is_contiguous})
        .groupBy("batch_id", "column_name")
        .agg(
            F.sum("lines").alias("batch_lines"),
            F.sum("shift").alias("shifts"),
            F.max("shift").alias("largest_shift"),
            (1 - F.sum("category_lines") / F.max("all_lines")).alias("absent_share"),
            (F.count_if("nothing_skipped") + 1).alias("rank"),
        )
    )
    shares_by_rank = categories.select("column_name", "rank", "overall_share")
    return batch_stats.join(shares_by_rank, ["column_name", "rank"], "left").select(
        "batch_id",
        "column_name",
        "batch_lines",
        ((F.col("shifts") + F.col("absent_share")) / 2).alias("distance"),
        F.greatest("largest_shift", "overall_share").alias("largest_shift"),
    )


def _rank_categories(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("category").agg(F.sum("lines").alias("category_lines"))
    frequency_order = [F.desc("category_lines"), "category"]
    line_count = F.col("category_lines")
    ranked_df = with_cumulative(
        with_range_blocks(totals.select("*", "category.column_name"), frequency_order),
        keys=["column_name"],
        order_by=frequency_order,
        block=F.col("block"),
        rank=CumulativeAggregate(F.sum, F.lit(1)),
        all_lines=CumulativeAggregate(F.sum, line_count, UNBOUNDED_FRAME),
    )
    return ranked_df.withColumn("overall_share", line_count / F.col("all_lines"))


def product_attribute_history(
    lines: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Build an SCD Type 2 product dimension, with a new version whenever the attributes change.

    A product's state in a batch is its most frequent attribute combination there, so each window
    partition has at most one row per batch.
    """
    states = (
        lines.dropna(subset=["product_id", *attributes])
        .groupBy("product_id", "batch_id", *attributes)
        .count()
        .groupBy("product_id", "batch_id")
        .agg(most_frequent_value(F.struct(*attributes), F.col("count")).alias("state"))
    )
    product_window = Window.partitionBy("product_id").orderBy("batch_id")
    is_unchanged = F.col("state").eqNullSafe(F.lag("state").over(product_window))
    return (
        states.withColumn("unchanged", is_unchanged)
        .filter(~F.col("unchanged"))
        .select(
            "product_id",
            F.row_number().over(product_window).alias("version"),
            "state.*",
            F.col("batch_id").alias("valid_from_batch"),
            F.lead("batch_id").over(product_window).alias("valid_to_batch"),
        )
    )
