"""Run each streaming job from a fresh checkpoint over all available input in a data directory.

To persist a stream's output and resume it later, build its job with your own output directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cartload.sources.tables import API_RESPONSES, RAW_LINES
from cartload.streaming import zones
from cartload.workspace import create_scratch_dir


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest newly landed files into the clean and rejected zones."""
    raw_df = RAW_LINES.stream(spark, data_dir)
    return zones.incremental_validation(raw_df, create_scratch_dir(spark)).catch_up()


def stream_payloads_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new API responses into the fact table without reprocessing history."""
    responses_df = API_RESPONSES.stream(spark, data_dir)
    return zones.payloads_to_fact(responses_df, create_scratch_dir(spark)).catch_up()


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of raw lines."""
    raw_df = RAW_LINES.stream(spark, data_dir)
    return zones.distinct_lines(raw_df, create_scratch_dir(spark)).catch_up()
