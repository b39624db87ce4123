"""Helpers for column selection, aggregation, hashing and bitmasks."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType


def column(name: str) -> Column:
    """Return a top-level column by its exact name, even if it contains dots or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def numeric_columns(df: DataFrame, subset: Collection[str] | None = None) -> list[str]:
    """Return the names of numeric columns, optionally restricted to ``subset``."""
    return _columns_of_type(df, NumericType, subset)


def text_columns(df: DataFrame, subset: Collection[str] | None = None) -> list[str]:
    """Return the names of string columns, optionally restricted to ``subset``."""
    return _columns_of_type(df, StringType, subset)


def _columns_of_type(
    df: DataFrame, data_type: type[DataType], subset: Collection[str] | None
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type)
        and (subset is None or field.name in subset)
    ]


def most_frequent_value(value: Column, count: Column) -> Column:
    """Compute the mode from value counts, breaking ties by lowest value with nulls last."""
    sort_keys = [
        (-count).alias("rarity"),
        value.isNull().alias("null"),
        value.alias("value"),
    ]
    return F.min(F.struct(*sort_keys))["value"]


def row_hash(column_names: Sequence[str], seed: int) -> Column:
    """Compute a 64-bit hash of the given columns and their null indicators."""
    return F.xxhash64(
        F.lit(seed), *column_names, *[F.isnull(name) for name in column_names]
    )


def bit(index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``index`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(index, F.lit(64)).cast("int")
    )
