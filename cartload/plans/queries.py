"""Run the jobs on a data directory's tables, writing to a new lake on shared scratch storage.

Each query reads back and returns the job's output. To keep the output, call the job directly
with your own directories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from cartload.operators.validation import cast_text_lines
from cartload.plans import compact, dimensions, release
from cartload.plans.dashboard import Dashboard
from cartload.plans.profile import Profiler
from cartload.schemas import RAW_LINE, SOURCE_FIELDS
from cartload.sources.drifted import read_drifted
from cartload.sources.lake import Lake
from cartload.sources.tables import (
    API_RESPONSES,
    NESTED_ORDERS,
    ORDERS_FACT,
    RAW_LINES,
    UNTYPED_LINES,
)
from cartload.workspace import (
    unique_database_name,
    create_scratch_dir,
    unique_table_name,
)

_BATCH_LINE = ("batch_id", *SOURCE_FIELDS)


def cast_untyped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the batches that were ingested as strings, and count the values that fail to cast."""
    return cast_text_lines(UNTYPED_LINES.read(spark, data_dir).select(*_BATCH_LINE))


def read_drifted_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed and the untyped raw files as one table."""
    paths = [RAW_LINES.path(data_dir), UNTYPED_LINES.path(data_dir)]
    return read_drifted(
        spark, paths, StructType([RAW_LINE[name] for name in _BATCH_LINE])
    )


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw zone into monthly partitions, and return a summary of each one."""
    raw_df = RAW_LINES.read(spark, data_dir)
    lake = Lake(create_scratch_dir(spark))
    return compact.monthly_summary(compact.compact_by_month(raw_df, lake))


def release_repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid lines, then merge in the quarantined lines that can be repaired."""
    lake = Lake(create_scratch_dir(spark))
    table = unique_table_name("orders_fact")
    release.publish_with_quarantine(RAW_LINES.read(spark, data_dir), lake, table)
    release.release_repaired(spark, lake, table)
    return spark.table(table)


def publish_dimensional_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history as a five-table dimensional model, and return the denormalised items."""
    lake = Lake(create_scratch_dir(spark))
    database = unique_database_name()
    dimensions.publish_model(ORDERS_FACT.read(spark, data_dir), lake, database)
    return dimensions.read_items(spark, lake, database)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eleven dashboard cards, and return each card's row count and maximum value."""
    return Dashboard().refresh(
        ORDERS_FACT.read(spark, data_dir), create_scratch_dir(spark)
    )


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw zone profile report as CSV, and return each one's row count and total."""
    profiler = Profiler(ignored=("batch_id", "fetched_at"))
    return profiler.profile_folder(
        spark, RAW_LINES.path(data_dir), create_scratch_dir(spark)
    )
