"""Distribution reports for numeric columns, computed over their non-null, finite values.

Each function takes the names of the ``columns`` to profile and skips missing or non-numeric
ones. The default is all numeric columns. Broadcast DataFrames have only one row per column.
"""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.casts import is_finite
from cartload.functions.columns import column, numeric_columns
from cartload.operators.quantiles import quantile, ranked_counts
from cartload.operators.ranking import top_per_group
from cartload.profiling.shards import summarise_shards
from cartload.workspace import checkpoint_dataframe, staged

# The measure columns of an order line, and the columns to plot as histograms.
ORDER_MEASURES = ("order_number", "days_since_prior_order", "add_to_cart_order")
CHARTED_ORDER_COLUMNS = (*ORDER_MEASURES, "reordered")

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
TAIL_QUANTILES = {"p95": 0.95, "p99": 0.99}
WHISKER_IQR_MULTIPLIER = 1.5

Columns = Collection[str] | None


def numeric_summary(
    table: DataFrame, columns: Columns = None, error: float = 0.001
) -> DataFrame:
    """Compute the exact count, mean, stddev, min and max, and approximate quartiles.

    The quartiles are observed values, accurate to within a rank error of ``error``.
    """
    count = F.col("count")
    by_column = Window.partitionBy("column_name")
    overall_mean = F.sum(count * F.col("mean")).over(by_column) / F.sum(count).over(
        by_column
    )
    sum_of_squares = count * (
        F.col("variance") + (F.col("mean") - F.col("overall_mean")) ** 2
    )
    return (
        _shard_statistics(table, columns, error)
        .withColumn("overall_mean", overall_mean)
        .groupBy("column_name")
        .agg(
            F.coalesce(F.sum(count), F.lit(0)).alias("value_count"),
            F.max("overall_mean").alias("mean"),
            F.sqrt(F.try_divide(F.sum(sum_of_squares), F.sum(count) - 1)).alias(
                "stddev"
            ),
            *_order_statistics(QUARTILES, error),
        )
    )


def quantile_report(
    table: DataFrame, columns: Columns = None, error: float = 0.01
) -> DataFrame:
    """Compute the exact min and max, and five approximate quantiles.

    The quantiles are observed values, accurate to within a rank error of ``error``.
    """
    statistics = _order_statistics(QUARTILES | TAIL_QUANTILES, error)
    return (
        _shard_statistics(table, columns, error).groupBy("column_name").agg(*statistics)
    )


def histogram(table: DataFrame, columns: Columns = None, bins: int = 50) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins."""
    values = _finite_values(table, columns).withColumn("count", F.lit(1))
    return histogram_from_counts(values, bins)


def histogram_from_counts(values: DataFrame, bins: int = 50) -> DataFrame:
    """Compute ``histogram`` from rows of ``column_name``, a finite ``value`` and its ``count``."""
    low = F.col("low")
    high = F.col("high")
    value = F.col("value")
    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = values.groupBy("column_name").agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )
    ranges = checkpoint_dataframe(ranges)

    bin_index = F.floor(F.try_divide((value - low) * bins, high - low))
    counts = (
        values.join(F.broadcast(ranges), "column_name")
        .groupBy(
            "column_name", F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin")
        )
        .agg(F.sum("count").alias("count"))
    )
    all_bins = ranges.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (low + F.col("bin") * (high - low) / bins).alias("bin_lower"),
        (low + (F.col("bin") + 1) * (high - low) / bins).alias("bin_upper"),
        F.coalesce("count", F.lit(0)).alias("value_count"),
    )


def box_stats(table: DataFrame, columns: Columns = None) -> DataFrame:
    """Compute exact interpolated quartiles, whiskers and outlier counts.

    Uses value counts that are ranked in blocks, so no single task holds an entire column.
    """
    counts = _finite_values(table, columns).groupBy("column_name", "value").count()
    return box_stats_from_counts(staged(counts))


def box_stats_from_counts(counts: DataFrame) -> DataFrame:
    """Compute ``box_stats`` from staged rows of ``column_name``, finite ``value`` and ``count``."""
    value, count = F.col("value"), F.col("count")
    quartiles = (
        ranked_counts(counts, ["column_name"])
        .groupBy("column_name")
        .agg(
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
        )
    )
    iqr_margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - iqr_margin, F.col("q3") + iqr_margin)
    return (
        counts.join(F.broadcast(quartiles), "column_name")
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(count)).alias("outlier_count"),
        )
    )


def uniform_sample(
    table: DataFrame,
    row_id: Column,
    columns: Columns = None,
    size: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` values per column without replacement, and count each sampled value.

    Each row gets a sampling key hashed from its ``row_id`` and the smallest keys are selected, so
    the sample is deterministic. Keys too large to have a realistic chance of selection are
    filtered out before the shuffle.
    """
    values = _finite_values(table, columns, F.xxhash64(row_id).alias("row_id"))
    sample_key = F.xxhash64("row_id", "column_name", F.lit(seed)) / 2.0**64 + 0.5
    # Oversample by twelve standard deviations above the requested sample size.
    oversample_size = size + 12 * math.sqrt(size) + 144
    population_sizes = values.groupBy("column_name").count()
    candidates = (
        values.withColumn("lot", sample_key)
        .join(F.broadcast(population_sizes), "column_name")
        .filter(F.col("lot") <= oversample_size / F.col("count"))
    )
    sample_df = top_per_group(candidates, ["column_name"], ["lot", "value"], size)
    return sample_df.groupBy("column_name", "value").agg(
        F.count("*").alias("sample_count")
    )


def _finite_values(table: DataFrame, columns: Columns, *id_cols: Column) -> DataFrame:
    """Unpivot to ``id_cols``, ``column_name`` and ``value``, keeping only finite values."""
    measures = [
        column(name).cast("double").alias(name)
        for name in numeric_columns(table, columns)
    ]
    if not measures:
        # Unpivot requires at least one value column, so use an all-null placeholder.
        measures = [F.lit(None).cast("double").alias("nothing")]
    values = table.unpivot(list(id_cols), measures, "column_name", "value")
    return values.filter(is_finite(F.col("value")))


def _shard_statistics(table: DataFrame, columns: Columns, error: float) -> DataFrame:
    """Compute each column's moments, min, max and quantile sketch per shard."""

    def build_aggs(number: Column) -> list[Column]:
        value = F.when(is_finite(number), number)
        return [
            F.count(value).alias("count"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.kll_sketch_agg_double(value, _sketch_size(error)).alias("sketch"),
        ]

    if not (cols := numeric_columns(table, columns)):
        return summarise_shards(table, {"nothing": build_aggs(F.lit(0.0))}).limit(0)
    return summarise_shards(
        table, {col: build_aggs(column(col).cast("double")) for col in cols}
    )


def _order_statistics(probabilities: Mapping[str, float], error: float) -> list[Column]:
    """Build aggregates that merge ``_shard_statistics`` into min, requested quantiles and max."""
    sketch = F.kll_merge_agg_double("sketch", _sketch_size(error))
    has_values = F.sum("count") > 0
    quantiles = [
        F.when(
            has_values, F.kll_sketch_get_quantile_double(sketch, F.lit(probability))
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return [F.min("min").alias("min"), *quantiles, F.max("max").alias("max")]


def _sketch_size(error: float) -> int:
    """Return the KLL sketch size k, with an 8x safety margin on its typical rank error of 1 / k."""
    return math.ceil(8 / error)
