"""Read and write CSV reports in a spreadsheet-compatible dialect that round-trips in Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartload.sources import files
from cartload.sources.tables import literal_table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
# when nullValue is set to something else, so use Unicode noncharacters as a sentinel.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def write_report(report_df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the report at ``path``, partitioned by the ``partition_by`` columns."""
    writer = report_df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **_CSV_OPTIONS
    )
    writer.partitionBy(*partition_by).csv(path)


def clear_report(spark: SparkSession, path: str) -> None:
    """Overwrite the report at ``path``, if it exists, with an empty, headerless CSV."""
    if files.exists(spark, path):
        spark.range(0).write.mode("overwrite").csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a saved report, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return literal_table(spark, [], schema)
    reader = spark.read.options(
        multiLine=True, nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
    )
    return reader.csv(path, schema).select(*schema.names)
