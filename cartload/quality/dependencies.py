"""Functional dependency checks, such as whether an ID determines its name.

The dashboard groups by name, so an ID with two names is split across two rows, and two IDs
with the same name are merged into one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Expected functional dependencies, as (key column, dependent column) pairs.
CATALOGUE_DEPENDENCIES = (
    ("product_id", "product_name"),
    ("product_name", "product_id"),
    ("product_id", "aisle_id"),
    ("aisle_id", "aisle"),
    ("aisle", "aisle_id"),
    ("aisle_id", "department_id"),
    ("department_id", "department"),
    ("department", "department_id"),
)


def dependency_conflicts(
    table: DataFrame, dependencies: Sequence[tuple[str, str]] = CATALOGUE_DEPENDENCIES
) -> DataFrame:
    """Per dependency, count keys with multiple values and rows that differ from their key's mode.

    Rows with a null key or value are excluded. The table is scanned once, and all dependencies
    are then checked against its distinct value combinations.
    """

    def build_pair(key_col: str, dependent_col: str) -> Column:
        return F.struct(
            F.lit(key_col).alias("key_column"),
            F.lit(dependent_col).alias("dependent_column"),
            F.col(key_col).cast("string").alias("key"),
            F.col(dependent_col).cast("string").alias("value"),
        )

    group_cols = dict.fromkeys(
        name for dependency in dependencies for name in dependency
    )
    pairs = F.inline(F.array(*[build_pair(*dependency) for dependency in dependencies]))
    combinations = table.groupBy(*group_cols).agg(F.count("*").alias("_rows"))
    dependency_cols = ["key_column", "dependent_column"]
    key_stats = (
        combinations.select(pairs, "_rows")
        .dropna()
        .groupBy(*dependency_cols, "key", "value")
        .agg(F.sum("_rows").alias("rows"))
        .groupBy(*dependency_cols, "key")
        .agg(
            F.sum("rows").alias("rows"),
            (F.sum("rows") - F.max("rows")).alias("dissenting"),
        )
    )
    return key_stats.groupBy(*dependency_cols).agg(
        F.count("*").alias("key_count"),
        F.count_if(F.col("dissenting") > 0).alias("conflicting_keys"),
        F.sum("dissenting").alias("dissenting_rows"),
        (F.sum("dissenting") / F.sum("rows")).alias("dissent_rate"),
    )
