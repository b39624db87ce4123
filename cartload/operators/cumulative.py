"""Window aggregates over groups that are too large for one task.

A standard window sorts a whole group in a single task. Here a group is split into consecutive
blocks. Each block gets two extra rows, which aggregate all preceding and following blocks, and is
then windowed independently. A task processes one block, or one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.session import repartition_by_row_count
from cartload.workspace import staged

RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

BLOCK_LENGTH = 4096

_BEFORE, _INSIDE, _AFTER = -1, 0, 1


class CumulativeAggregate(NamedTuple):
    """An aggregate of ``value`` over a ``frame``. It must be mergeable: a sum, min or max."""

    aggregate: Callable[[str], Column]
    value: Column
    frame: tuple[int, int] = RUNNING_FRAME


def position_block(position: Column) -> Column:
    """Return the block ID for rows ordered by an integer, such as an order number."""
    return F.call_function("div", position, F.lit(BLOCK_LENGTH))


def magnitude_block(value: Column) -> Column:
    """Return a log-scale block ID for rows ordered by a finite number of any magnitude."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BLOCK_LENGTH)


def with_range_blocks(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and materialize rows, adding the partition ID as ``block``.

    Works for any sort order, regardless of how many rows tie on the first sort column.
    """
    return staged(
        rows.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def with_cumulative(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    spans_blocks: Column | None = None,
    row_count: int | None = None,
    **columns: CumulativeAggregate,
) -> DataFrame:
    """Add one column per keyword argument, equivalent to a window over ``keys`` and ``order_by``.

    Args:
        block: Block ID that splits each group. Must be non-decreasing along ``order_by``.
        spans_blocks: Optional predicate that is true for all rows of multi-block groups.
            Other groups then skip the cross-block aggregation.
        row_count: Approximate row count, if known. Determines the number of tasks.
    """
    values = {name: spec.value for name, spec in columns.items()}
    data_rows = rows.withColumns({**values, "_block": block, "_place": F.lit(_INSIDE)})
    to_summarise = data_rows if spans_blocks is None else data_rows.filter(spans_blocks)
    summaries = _cross_block_aggregates(to_summarise, keys, columns)
    padded = data_rows.unionByName(summaries, allowMissingColumns=True)
    padded = repartition_by_row_count(padded, [*keys, "_block"], row_count)

    block_window = Window.partitionBy(*keys, "_block").orderBy("_place", *order_by)
    results = {
        name: spec.aggregate(name).over(block_window.rowsBetween(*spec.frame))
        for name, spec in columns.items()
    }
    return (
        padded.withColumns(results)
        .filter(F.col("_place") == _INSIDE)
        .drop("_block", "_place")
    )


def _cross_block_aggregates(
    rows: DataFrame, keys: Sequence[str], columns: Mapping[str, CumulativeAggregate]
) -> DataFrame:
    """Return up to two summary rows per block: one for preceding blocks, one for following."""
    blocks = rows.groupBy(*keys, "_block").agg(
        *[spec.aggregate(name).alias(name) for name, spec in columns.items()]
    )

    def build_summary(position: int, order: Column) -> Column:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(*PRECEDING_FRAME)
        merged = [
            columns[name].aggregate(name).over(window).alias(name) for name in columns
        ]
        summary = F.struct(F.lit(position).alias("_place"), *merged)
        return F.when(F.count("*").over(window) > 0, summary)

    summaries = F.array(
        build_summary(_BEFORE, F.asc("_block")), build_summary(_AFTER, F.desc("_block"))
    )
    return (
        blocks.select(*keys, "_block", summaries.alias("sides"))
        .select(*keys, "_block", F.inline("sides"))
        .filter(F.col("_place").isNotNull())
    )
