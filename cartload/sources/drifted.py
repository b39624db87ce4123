"""Read Parquet files with schema drift into a single DataFrame.

Spark cannot scan a column that is numeric in one file and a string in another. Files are
therefore grouped by footer schema, and each group is read with its own schema and then cast.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cartload.operators.validation import cast_columns
from cartload.schemas import struct_of
from cartload.sources import files
from cartload.sources.tables import literal_table
from cartload.workspace import run_concurrently

FEW_FILES = 16


def read_drifted(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **derived: Column
) -> DataFrame:
    """Read the files or folders in ``paths`` and conform them to ``schema`` by column name.

    Missing columns and values that cannot be cast to the target type become null. Columns in
    ``derived`` are computed instead of read, and may reference the file's ``_metadata``.
    """
    listing = (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
    )
    uris = sorted(listing.inputFiles())
    groups = (
        [[uri] for uri in uris]
        if len(uris) <= FEW_FILES
        else _group_files_by_schema(spark, uris)
    )
    groups = [[files.escape_glob(unquote(uri)) for uri in group] for group in groups]

    sample_paths = [group[0] for group in groups]
    file_schemas = run_concurrently(
        spark, lambda path: spark.read.parquet(path).schema, sample_paths
    )
    paths_by_schema = defaultdict(list)
    for file_schema, group in zip(file_schemas, groups, strict=True):
        paths_by_schema[file_schema] += group

    target_types = {field.name: field.dataType for field in schema}
    scans = []
    for file_schema, group in paths_by_schema.items():
        df = spark.read.schema(file_schema).parquet(*group).withColumns(derived)
        scans.append(cast_columns(df, target_types).select(*target_types))
    return (
        reduce(DataFrame.unionByName, scans)
        if scans
        else literal_table(spark, [], schema)
    )


def _group_files_by_schema(spark: SparkSession, uris: Sequence[str]) -> list[list[str]]:
    """Read Parquet footers on the executors and return the file URIs grouped by schema."""

    def read_footer_schema(uri: str) -> str:
        try:
            file_schema = pq.read_schema(uri.replace("s3a://", "s3://", 1))
        except (OSError, pa.ArrowException):
            # Arrow cannot read this file, so put it in its own group for Spark to inspect.
            return uri
        return repr([(field.name, str(field.type)) for field in file_schema])

    uris_df = literal_table(
        spark, [(uri,) for uri in uris], struct_of(uri=StringType())
    )
    schemas_df = uris_df.withColumn(
        "stored", F.udf(read_footer_schema, useArrow=True)("uri")
    )
    groups = schemas_df.groupBy("stored").agg(F.collect_list("uri").alias("uris"))
    return [group.uris for group in groups.collect()]
