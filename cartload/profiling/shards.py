"""Two-stage aggregation of many columns in a single scan.

A sketch takes up to a few hundred kilobytes. With one per column and input file, a single final
task would have to merge gigabytes, so the sketches are first merged per shard of the input.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartload.schemas import struct_of
from cartload.sources.tables import literal_table

SHARDS = 512


def summarise_shards(
    table: DataFrame, aggs: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute each column's ``aggs`` per shard, for the caller to merge by ``column_name``."""
    structs = [F.struct(F.lit(name).alias("column_name"), *aggs[name]) for name in aggs]
    shard_stats = table.groupBy(F.spark_partition_id() % SHARDS).agg(
        F.array(*structs).alias("rows")
    )
    return add_placeholder_rows(shard_stats.select(F.inline_outer("rows")), aggs)


def add_placeholder_rows(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add an otherwise null row per ``column_name``, so that an empty table is still reported."""
    names = [(name,) for name in columns]
    placeholders = literal_table(
        rows.sparkSession, names, struct_of(column_name=StringType())
    )
    return rows.unionByName(placeholders.coalesce(1), allowMissingColumns=True)
