"""Value frequency reports. Null is counted as a distinct value."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    VariantType,
)

from cartload.functions.columns import column, text_columns
from cartload.operators.ranking import top_per_group
from cartload.schemas import struct_of
from cartload.sources.tables import literal_table

VALUE_COUNTS_SCHEMA = struct_of(
    column_name=StringType(),
    value=StringType(),
    number=DoubleType(),
    value_count=LongType(),
)
TOP_VALUES_LIMIT = 20
LOW_CARDINALITY_THRESHOLD = 50


def value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct value per column.

    ``value`` holds the value as a string, and ``number`` holds it as a double for numeric columns.
    Columns of the same type are counted together in that type, so each column is read only once.
    """
    cols_by_type = defaultdict(list)
    for name in columns:
        cols_by_type[table.schema[name].dataType].append(column(name))

    def count_values(data_type: DataType, cols: list[Column]) -> DataFrame:
        number = F.col("value") if isinstance(data_type, NumericType) else F.lit(None)
        values = table.unpivot([], cols, "column_name", "value")
        if VariantType().json() in data_type.json():
            # Variants are not comparable at any nesting depth, so group by their JSON instead.
            values = values.withColumn("value", F.to_json("value"))
        return (
            values.groupBy("column_name", "value")
            .count()
            .select(
                "column_name",
                F.col("value").cast("string"),
                number.cast("double"),
                "count",
            )
            .toDF(*VALUE_COUNTS_SCHEMA.names)
        )

    if not cols_by_type:
        return literal_table(table.sparkSession, [], VALUE_COUNTS_SCHEMA)
    return reduce(
        DataFrame.unionByName, [count_values(*group) for group in cols_by_type.items()]
    )


def top_values(
    table: DataFrame, limit: int = TOP_VALUES_LIMIT, max_distinct: int | None = None
) -> DataFrame:
    """Return the most frequent values of each string column with more than one distinct value.

    If ``max_distinct`` is set, columns with a higher cardinality are also skipped.
    """
    return top_values_from_counts(
        value_counts(table, text_columns(table)), limit, max_distinct
    )


def top_values_from_counts(
    counts: DataFrame, limit: int = TOP_VALUES_LIMIT, max_distinct: int | None = None
) -> DataFrame:
    """Compute ``top_values`` from precomputed ``value_counts``."""
    # One value past each cardinality bound is enough to check it without a full distinct count.
    top_n = max(limit, (max_distinct or 1) + 1)
    order_by = [F.desc("value_count"), F.asc_nulls_last("value")]
    top_df = top_per_group(counts, ["column_name"], order_by, top_n)
    return (
        top_df.withColumn("seen", F.count("*").over(Window.partitionBy("column_name")))
        .filter(
            F.col("seen").between(2, max_distinct or top_n) & (F.col("rank") <= limit)
        )
        .select("column_name", "rank", "value", "value_count")
    )


def low_cardinality_values(
    table: DataFrame,
    limit: int = TOP_VALUES_LIMIT,
    max_distinct: int = LOW_CARDINALITY_THRESHOLD,
) -> DataFrame:
    """Return bar chart data for low-cardinality string columns."""
    return top_values(table, limit, max_distinct)


def lines_by(table: DataFrame, name: str) -> DataFrame:
    """Count rows per distinct value of one column, sorted by value."""
    return (
        table.groupBy(column(name))
        .agg(F.count("*").alias("line_count"))
        .orderBy(column(name))
    )
