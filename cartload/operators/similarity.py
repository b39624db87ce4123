"""Set similarity join using MinHash LSH banding (Broder, 1997) and exact verification."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.columns import bit
from cartload.functions.ratios import jaccard
from cartload.operators.cooccurrence import Baskets
from cartload.operators.skew import lookup_join
from cartload.session import estimate_task_count
from cartload.workspace import staged

MAX_FALSE_NEGATIVE_RATE = 0.01
MIN_HASHES_PER_BAND = 3
# Similarity expected by chance. Bands are sized so that sets at this level rarely collide.
BASELINE_SIMILARITY = 0.04
BANDS_PER_SHARD = 8
ELEMENTS_PER_CHUNK = 4096


def choose_lsh_params(set_count: int, threshold: float) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band.

    Pairs at ``threshold`` are missed with probability at most ``MAX_FALSE_NEGATIVE_RATE``.
    """
    if not 0 < threshold < 1:
        raise ValueError("the similarity threshold must lie strictly between 0 and 1")
    required_hashes = math.ceil(math.log(max(set_count, 1), 1 / BASELINE_SIMILARITY))
    band_size = max(MIN_HASHES_PER_BAND, required_hashes)
    return (
        math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE, 1 - threshold**band_size)),
        band_size,
    )


def find_similar_sets(
    df: DataFrame,
    set_id_col: str,
    element_col: str,
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Return similar sets ``a`` < ``b`` with their ``shared`` count and Jaccard ``similarity``.

    ``df`` must have one row per set ID and element. Sets are never collected into arrays, so they
    can be of any size.
    """
    members = staged(df.select(set_id_col, element_col).toDF("owner", "element"))
    set_stats = staged(
        members.groupBy("owner")
        .agg(F.count("*").alias("size"), F.bit_or(bit(F.hash("element"))).alias("mask"))
        .filter(F.col("size") >= min_size)
    )
    set_count, member_count = set_stats.agg(F.count("*"), F.sum("size")).first()
    enriched = lookup_join(members, set_stats, ["owner"], lookup_rows=set_count)
    buckets = staged(
        _lsh_buckets(
            enriched, member_count or 0, *choose_lsh_params(set_count, threshold)
        )
    )

    shared_count = F.count("*")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return (
        _candidate_pairs(buckets, threshold)
        .join(members.toDF("a", "element").hint("merge"), "a")
        .join(members.toDF("b", "element").hint("merge"), ["b", "element"], "left_semi")
        .groupBy("a", "b", size_a, size_b)
        .agg(
            shared_count.alias("shared"),
            jaccard(shared_count, size_a, size_b).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
        .drop("size_a", "size_b")
    )


def _candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return set pairs that share a bucket, pruning those ruled out by their sizes and bitmasks."""
    size_a, size_b = F.col("a.size"), F.col("b.size")
    # Each bit that differs between the masks implies at least one element that only one set has.
    min_unshared = F.bit_count(F.col("a.mask").bitwiseXOR(F.col("b.mask")))
    max_shared = F.least(size_a, size_b, F.floor((size_a + size_b - min_unshared) / 2))
    return (
        Baskets.of(buckets, "bucket", F.struct("owner", "size", "mask"))
        .pairs()
        .filter(jaccard(max_shared, size_a, size_b) >= threshold)
        .select("a.owner", size_a, "b.owner", size_b)
        .toDF("a", "size_a", "b", "size_b")
        .distinct()
    )


def _lsh_buckets(
    members: DataFrame, member_count: int, band_count: int, band_size: int
) -> DataFrame:
    """Return one row per set and band, with a hash of the band's MinHash values as ``bucket``."""

    def hash_band(band: int) -> Column:
        base_seed = (F.col("shard") * BANDS_PER_SHARD + band) * band_size
        minhashes = [
            F.min(F.xxhash64("element", base_seed + i)) for i in range(band_size)
        ]
        return F.xxhash64(*minhashes)

    # Each set is hashed in one task, unless it is large enough to be split into chunks.
    chunk_id = F.pmod(F.hash("element"), F.ceil(F.col("size") / ELEMENTS_PER_CHUNK))
    shards = list(range(math.ceil(band_count / BANDS_PER_SHARD)))
    task_count = estimate_task_count(members.sparkSession, member_count * len(shards))
    return (
        members.repartition(task_count, "owner", chunk_id)
        .withColumn("shard", F.explode(F.lit(shards)))
        .groupBy("owner", "size", "mask", "shard")
        .agg(F.array(*map(hash_band, range(BANDS_PER_SHARD))).alias("buckets"))
        .select(F.explode("buckets").alias("bucket"), "owner", "size", "mask")
    )
