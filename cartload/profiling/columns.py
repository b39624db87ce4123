"""Column-level reports, with one row per column of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from cartload.functions.columns import column, numeric_columns, text_columns
from cartload.functions.ratios import ratio_or_zero
from cartload.profiling.categories import value_counts
from cartload.profiling.shards import summarise_shards, add_placeholder_rows
from cartload.schemas import struct_of
from cartload.sources.tables import literal_table

SCHEMA_REPORT = struct_of(
    column_name=StringType(),
    position=IntegerType(),
    spark_type=StringType(),
    nullable=BooleanType(),
    kind=StringType(),
)
NULL_REPORT = struct_of(
    column_name=StringType(),
    null_count=LongType(),
    null_rate=DoubleType(),
    non_null_count=LongType(),
)

# HyperLogLog sketches with 2**15 registers have a standard error of 0.6 percent.
SKETCH_BITS = 15


def schema_report(table: DataFrame) -> DataFrame:
    """Report each column's position, type, nullability and kind (numeric, string or other)."""
    kinds = dict.fromkeys(numeric_columns(table), "numeric")
    kinds |= dict.fromkeys(text_columns(table), "string")
    rows = [
        (
            field.name,
            position,
            repr(field.dataType),
            field.nullable,
            kinds.get(field.name, "other"),
        )
        for position, field in enumerate(table.schema, start=1)
    ]
    return literal_table(table.sparkSession, rows, SCHEMA_REPORT).coalesce(1)


def null_report(table: DataFrame) -> DataFrame:
    """Count nulls per column, highest null rate first. Empty strings and NaN are non-null."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("non_null_count"),
        )
        for name in table.columns
    ]
    counts = table.agg(F.count("*").alias("row_count"), F.array(*structs).alias("rows"))
    null_count = F.col("row_count") - F.col("non_null_count")
    report_df = counts.select(F.inline_outer("rows"), "row_count").select(
        "column_name",
        null_count.alias("null_count"),
        ratio_or_zero(null_count, F.col("row_count")).alias("null_rate"),
        "non_null_count",
    )
    return report_df.orderBy(F.desc("null_rate"), "column_name")


def null_rate_ranking(nulls: DataFrame) -> DataFrame:
    """Rank the columns of a null report by ascending null rate."""
    rank = F.row_number().over(Window.orderBy("null_rate", "column_name"))
    return nulls.select("column_name", "null_rate", rank.alias("rank"))


def distinct_report(table: DataFrame) -> DataFrame:
    """Return each column's exact distinct count, highest first. Null counts as a value."""
    return distinct_report_from_counts(
        value_counts(table, table.columns), table.columns
    )


def distinct_report_from_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``distinct_report`` for ``columns`` from their precomputed ``value_counts``."""
    distinct_count = F.count("value_count")
    return (
        add_placeholder_rows(counts, columns)
        .groupBy("column_name")
        .agg(
            distinct_count.alias("distinct_count"),
            ratio_or_zero(distinct_count, F.sum("value_count")).alias("distinct_rate"),
        )
        .orderBy(F.desc("distinct_count"), "column_name")
    )


def approx_distinct_report(table: DataFrame) -> DataFrame:
    """Estimate each column's distinct count in a single scan, without shuffling the values."""

    def build_aggs(name: str) -> list[Column]:
        # Hash first so the sketch accepts any type and counts nulls and empty strings as values.
        is_nested = table.schema[name].dataType.typeName() in (
            "array",
            "map",
            "struct",
            "variant",
        )
        value = column(name)
        is_null = column(name).isNull()
        hashed = F.xxhash64(F.to_json(value) if is_nested else value, is_null)
        return [
            F.hll_sketch_agg(hashed, SKETCH_BITS).alias("sketch"),
            F.count("*").alias("rows"),
            F.bool_or(is_null).alias("has_null"),
        ]

    shard_stats = summarise_shards(
        table, {name: build_aggs(name) for name in table.columns}
    )
    return shard_stats.groupBy("column_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
            "distinct_estimate"
        ),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        (F.count_if("has_null") > 0).alias("has_null"),
    )
