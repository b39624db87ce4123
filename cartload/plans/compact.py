"""Compact small per-run files into monthly partitions of fewer, larger files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.schemas import RAW_LINE
from cartload.sources import files
from cartload.sources.lake import Lake, overwrite_folder
from cartload.sources.warehouse import RowCountMismatch
from cartload.workspace import run_concurrently

MONTH_COLUMN = "landed_month"

_FOLDER = "compacted"


def compact_by_month(raw: DataFrame, lake: Lake) -> DataFrame:
    """Write raw lines partitioned by ``fetched_at`` month, verify row counts and return the copy.

    The source is left untouched, and the previous run's output is overwritten.
    """
    spark = raw.sparkSession
    target = lake.folder(_FOLDER)
    if files.reads_from(raw, target):
        raise ValueError(f"compacting into {target} would overwrite the source")

    with_month = raw.withColumn(
        MONTH_COLUMN, F.date_format(F.to_date("fetched_at"), "yyyy-MM")
    )
    compacted = overwrite_folder(
        with_month.hint("rebalance", MONTH_COLUMN), target, MONTH_COLUMN
    )
    expected, actual = run_concurrently(spark, _rows_per_month, [with_month, compacted])
    if actual != expected:
        raise RowCountMismatch(
            f"the source has {expected} rows per month, the copy {actual}"
        )
    return compacted


def read_compacted(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the raw lines written by the latest compaction."""
    return spark.read.schema(RAW_LINE).parquet(lake.folder(_FOLDER)).drop(MONTH_COLUMN)


def monthly_summary(compacted: DataFrame) -> DataFrame:
    """Return line, batch and order counts and the batch ID range for each compacted month."""
    line_counts = compacted.groupBy(MONTH_COLUMN, "batch_id", "order_id").count()
    return line_counts.groupBy(MONTH_COLUMN).agg(
        F.sum("count").alias("line_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )


def _rows_per_month(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy(MONTH_COLUMN).count().collect())
