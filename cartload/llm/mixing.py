"""Mix sources to target weights by upsampling and downsampling their documents.

Only built-in Spark functions are used. Source totals use partial aggregation, so a source that holds
most of the corpus does not cause skew, and the sources are never collected onto a single node.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.documents import unpack_row
from cartload.llm.text import WORD_PATTERN
from cartload.operators.cumulative import (
    CumulativeAggregate,
    with_cumulative,
    with_range_blocks,
)
from cartload.operators.skew import lookup_join
from cartload.workspace import MaterializedTable

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_SAMPLING_BITS = 53


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches documents with a null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = [F.asc_nulls_last("source")]
        row_number = CumulativeAggregate(F.sum, F.lit(1))
        blocked = with_range_blocks(sources, order)
        numbered = with_cumulative(blocked, [], order, F.col("block"), place=row_number)
        weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in weights]), weight_idx)
        return numbered.withColumn("weight", weight).drop("block", "place")

    return assign_weights


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    docs: DataFrame,
    weighting: Weighting,
    total: float = 1.0,
    max_rate: float = 4.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target``, ``rate`` and ``seed`` for each ``source``.

    A budget of ``total`` times the corpus word count is allocated by weight. Each target is capped
    at ``max_rate`` times the source's size; the excess is redistributed among the other sources, or
    left unallocated if all are capped. Null is treated as a separate source. A source with no words
    or no weight gets a target of 0.

    Sampling variance can leave a source with few documents far from its target, so each source uses
    the seed in ``seeds`` whose sample comes closest. Pass a single seed for unconditioned sampling.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    with MaterializedTable(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    ) as doc_sizes:
        sources = MaterializedTable(
            weighting(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
        with sources as weighted:
            scale = _words_per_weight(weighted, total, max_rate)
            target = F.least(weight * scale, size * float(max_rate))
            rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
            targets = weighted.withColumns({"target": target, "rate": rate})
            return MaterializedTable(_with_best_seed(targets, doc_sizes, seeds)).rows


def plan_mix(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each row's number of ``copies`` in the mix and its source's ``source_size`` and ``target``.

    The copy count is the integer part of the source's rate, plus one with probability equal to the
    fractional part. Sampling hashes the source's seed and the ``doc_id``, so it is deterministic
    across reruns and across rows with the same or a null id. Sources missing from ``targets`` get
    no copies. Null or empty text is sampled like any other. Existing columns with the output names
    are overwritten, and empty input returns no rows.
    """
    joined = _with_targets(
        docs.select("doc_id", "source", F.struct("*").alias("row")), targets
    )
    copies = F.coalesce(_sample_copy_count(F.col("seed")), F.lit(0))
    return unpack_row(
        joined,
        {
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "copies": copies,
        },
    )


def explode_copies(plan: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Explode a plan into one row per copy, replacing ``copies`` with a zero-based ``copy`` index.

    With ``keep_unused``, a document with no copies is kept as one row with a null ``copy``.
    """
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    explode = F.explode_outer if keep_unused else F.explode
    return plan.withColumn("copy", explode(copy_indices)).drop("copies")


def _sample_copy_count(seed: Column) -> Column:
    rate = F.col("rate")
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(seed.cast("long"), "doc_id"), 64 - _SAMPLING_BITS
    )
    has_extra_copy = hash_bits / float(1 << _SAMPLING_BITS) < rate - F.floor(rate)
    return F.floor(rate) + has_extra_copy.cast("long")


def _with_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Left-join the targets on source. The join key is wrapped in a struct to make it null-safe."""
    join_key = F.struct("source").alias("key")
    keyed_targets = targets.select("*", join_key).drop("source")
    return lookup_join(
        df.select("*", join_key), keyed_targets, ["key"], "left", targets.count()
    ).drop("key")


def _with_best_seed(
    targets: DataFrame, doc_sizes: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def evaluate_seed(seed: int) -> Column:
        abs_error = F.abs(
            F.sum(F.col("size") * _sample_copy_count(F.lit(seed))) - F.col("target")
        )
        return F.struct(abs_error.alias("miss"), F.lit(seed).cast("long").alias("seed"))

    best_seed = F.array_min(F.array(*map(evaluate_seed, seeds))).seed.alias("seed")
    return _with_targets(doc_sizes, targets).groupBy(*targets.columns).agg(best_seed)


def _words_per_weight(sources: DataFrame, total: float, max_rate: float) -> float:
    """Solve for the words per unit weight at which uncapped sources use up the remaining budget.

    Each iteration caps at least one more source. This is Newton's method on a concave function, so
    it converges in a few iterations even with many sources.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= size * float(max_rate)
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (total * corpus_words - max_rate * capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return scale
        scale = next_scale
