"""Joins and shuffles that keep partitions balanced under data skew.

Hot keys are detected by sampling. The sample only affects partitioning; no rows are dropped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cartload.session import shuffle_partitions, repartition_by_row_count
from cartload.sources.tables import literal_table

ROWS_PER_KEY = 250_000
SAMPLED_ROWS_PER_KEY = 250
SALTS_PER_PARTITION = 4
BROADCAST_ROWS = 500_000
UNSALTED = -1


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow table if ``row_count`` allows it; otherwise hint a sort-merge join."""
    return F.broadcast(rows) if is_broadcastable(row_count) else rows.hint("merge")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task and their number of ``salts``, or None.

    The result's size is bounded by the number of shuffle partitions, regardless of data volume.
    """
    salt_budget = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_KEY / ROWS_PER_KEY)
    rows_per_task = ROWS_PER_KEY * fraction
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    top_keys = (
        counts.filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"))
        .take(salt_budget)
    )
    if not top_keys:
        return None
    rows_per_task = max(
        rows_per_task, sum(row["count"] for row in top_keys) / salt_budget
    )
    salt_counts = [
        (*row[:-1], math.ceil(row["count"] / rows_per_task)) for row in top_keys
    ]
    hot_keys = literal_table(rows.sparkSession, salt_counts, counts.schema)
    return F.broadcast(hot_keys.withColumnRenamed("count", "salts"))


def with_salt(rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    """Add a ``salt`` column that distributes the rows of hot keys. Other keys get ``UNSALTED``.

    The salt is derived from the input partition ID, so even identical rows are split, and a
    retried task sends its rows to the same shuffle partitions.
    """
    salt = F.coalesce(F.spark_partition_id() % F.col("salts"), F.lit(UNSALTED))
    return (
        rows.join(hot_keys, list(keys), "left").withColumn("salt", salt).drop("salts")
    )


def group_by_high_cardinality(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> GroupedData:
    """Group approximately ``row_count`` rows whose ``keys`` are mostly distinct.

    Map-side aggregation of such rows saves nothing and holds a whole input split in memory, so
    they are shuffled first. Hot keys are partially aggregated by salt, then merged in a second
    shuffle.
    """
    hot_keys = find_hot_keys(rows, keys) if row_count > ROWS_PER_KEY else None
    if hot_keys is None:
        return repartition_by_row_count(rows, keys, row_count).groupBy(*keys)
    salted = with_salt(rows, keys, hot_keys)
    return repartition_by_row_count(salted, [*keys, "salt"], row_count).groupBy(*keys)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        lookup_rows: Row count of a narrow lookup table, if known. A small table is
            broadcast to avoid shuffling ``rows``.
        row_count: Row count of ``rows``, if known. Determines the number of tasks.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a salted lookup"
        )
    if lookup_rows is not None and is_broadcastable(lookup_rows):
        return rows.join(F.broadcast(lookup), list(keys), how)

    def sort_merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        left, right = (
            repartition_by_row_count(side, on, row_count) for side in (left, right)
        )
        # Without the hint, Spark may underestimate a highly compressed table and broadcast it.
        return left.join(right.hint("merge"), on, how)

    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return sort_merge_join(rows, lookup, list(keys))
    all_salts = F.coalesce(F.sequence(F.lit(0), F.col("salts") - 1), F.lit([UNSALTED]))
    replicated = lookup.join(hot_keys, list(keys), "left").withColumn(
        "salt", F.explode(all_salts)
    )
    salted = with_salt(rows, keys, hot_keys)
    return sort_merge_join(salted, replicated.drop("salts"), [*keys, "salt"]).drop(
        "salt"
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join with every key salted by ``salt_by``, avoiding a job to detect hot keys.

    Lookup rows are replicated only to the salts that occur for their key. ``rows`` is read twice.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(rows.sparkSession)))
    salted = rows.withColumn("salt", salt)
    replicated = salted.select(key, "salt").distinct().join(lookup.hint("merge"), key)
    return salted.join(replicated.hint("merge"), [key, "salt"], "left").drop("salt")
