"""Profiling queries for a data directory's raw zone, including invalid and duplicate lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.profiling import categories, columns, measures
from cartload.profiling.measures import CHARTED_ORDER_COLUMNS, ORDER_MEASURES
from cartload.schemas import SOURCE_FIELDS
from cartload.sources import files
from cartload.sources.reports import read_report, write_report
from cartload.sources.tables import RAW_LINES
from cartload.workspace import create_scratch_dir


def _source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return RAW_LINES.read(spark, data_dir).select(*SOURCE_FIELDS)


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema of the source fields as stored in Parquet."""
    raw_df = spark.read.parquet(RAW_LINES.path(data_dir))
    return columns.schema_report(raw_df.drop("batch_id", "fetched_at"))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and null rate of every source field."""
    return columns.null_report(_source_fields(spark, data_dir))


def null_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the null report as CSV, then read it back and rank the fields by completeness."""
    path = files.join(create_scratch_dir(spark), "nulls")
    write_report(profile_nulls(spark, data_dir), path)
    return columns.null_rate_ranking(read_report(spark, path, columns.NULL_REPORT))


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of every source field."""
    return columns.distinct_report(_source_fields(spark, data_dir))


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap approximate distinct count of every source field."""
    return columns.approx_distinct_report(_source_fields(spark, data_dir))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of every string field."""
    return categories.top_values(_source_fields(spark, data_dir))


def profile_low_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each string field with at most 50 distinct values."""
    return categories.low_cardinality_values(_source_fields(spark, data_dir))


def lines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by day-of-week code."""
    return categories.lines_by(RAW_LINES.read(spark, data_dir), "order_dow")


def lines_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by hour of day."""
    return categories.lines_by(RAW_LINES.read(spark, data_dir), "order_hour_of_day")


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and quartiles of the measures."""
    return measures.numeric_summary(RAW_LINES.read(spark, data_dir), ORDER_MEASURES)


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven quantiles of each measure to show the tails of its distribution."""
    return measures.quantile_report(RAW_LINES.read(spark, data_dir), ORDER_MEASURES)


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms over all rows."""
    return measures.histogram(RAW_LINES.read(spark, data_dir), CHARTED_ORDER_COLUMNS)


def profile_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for the measures."""
    return measures.box_stats(RAW_LINES.read(spark, data_dir), ORDER_MEASURES)


def chart_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of 10,000 values per measure for plotting."""
    row_id = F.struct(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    lines = RAW_LINES.read(spark, data_dir)
    return measures.uniform_sample(lines, row_id, CHARTED_ORDER_COLUMNS)
