"""Exact Jaccard similarity join on word shingles, and the resulting document clusters.

1. A global frequency count orders each document's shingles from rare to common. Similar documents
   must share one of their rarest shingles (prefix filtering), so a document is pruned if its
   prefix shingles occur nowhere else.
2. Documents with identical sets are linked immediately and deduplicated to one canonical document.
3. For each prefix shingle, a document is assigned to the block of the first document containing
   it. Similar documents always share a block, and a near-duplicate cluster spans very few blocks.
4. Documents in each block are joined using signature trees. Large blocks are split into tiles.
5. For components, tiles emit only enough links to connect their groups. For pairs, they emit all
   links.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartload.llm import exchange
from cartload.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    runs,
    mix64,
    radix_argsort,
    run_start_mask,
    window_hashes,
)
from cartload.llm.census import SliceKeys, SharedKeys, map_shared_keys
from cartload.llm.documents import (
    select_versioned_docs,
    repartition_if_small,
    total_text_bytes,
)
from cartload.llm.signature_tree import SignatureJoin
from cartload.llm.text import to_utf8_bytes, hash_words
from cartload.operators.graph import connected_components
from cartload.operators.skew import broadcast_if_small, lookup_join
from cartload.session import shuffle_partitions
from cartload.workspace import MaterializedTable

BYTES_PER_WORD = 6
# Fixed per-document overhead in a tile, measured in shingles.
DOCUMENT_WEIGHT = 300
# Shards that are only self-joined are this many times smaller, since finer splits add no cost.
SHARD_SPLIT_FACTOR = 6

_PROFILE_SCHEMA = (
    "doc_id long, version long, n_shingles long, sum_a long, sum_b long, "
    "n_own long, typicality double, blocks array<long>"
)
_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_PAIR_SCHEMA = _LINK_SCHEMA.append(pa.field("jaccard", pa.float64()))
_FINGERPRINT_COLUMNS = ["n_shingles", "sum_a", "sum_b"]
_TILE_KEYS = ["block", "shard", "stray_shard"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle length, similarity threshold and the shingle budget for each side of a tile."""

    shingle_words: int = 5
    threshold: float = 0.75
    tile_shingles: int = 100_000

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point rounding."""
        return Fraction(str(self.threshold))


def jaccard_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    A document is represented by the 64-bit hashes of its distinct shingles, after ASCII
    lowercasing. A text shorter than a shingle counts as one shingle. A null or wordless text has
    no shingles and no links. Documents are linked if their Jaccard similarity meets the threshold,
    and components are the transitive closure of these links.

    Rows sharing an id are treated as one document with the union of their links. Rows with a null
    id have no links and a null component. Texts are never truncated, other columns are ignored,
    and an empty input gives an empty result.
    """
    texts = select_versioned_docs(docs)
    profiles = _compute_profiles(texts, similarity).rows
    with MaterializedTable(_with_canonical_ids(profiles)) as candidates:
        components = _find_components(candidates, texts, similarity)
    labelled = profiles.join(components, F.col("doc_id") == F.col("node"), "left")
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    return labelled.select("doc_id", "n_shingles", component_id)


def jaccard_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return similar pairs as ids ``a`` and ``b`` (smaller first) with their exact ``jaccard``.

    Documents with identical shingle sets form an equivalence class represented by its smallest id.
    Every other member is paired only with that id, at similarity 1. All links between classes are
    returned, so the output is quadratic in the size of a near-duplicate cluster, which
    ``jaccard_components`` avoids.

    Shingling is the same as in that function. Rows with no words or a null id are excluded. Rows
    sharing an id are treated as one document, using the highest similarity among their texts.
    Other columns are ignored, and an empty input gives an empty result.
    """
    texts = select_versioned_docs(docs)
    is_canonical = F.col("doc_id") == F.col("original")
    with _compute_profiles(texts, similarity) as profiles:
        candidates = MaterializedTable(_with_canonical_ids(profiles)).rows
    members = MaterializedTable(
        _block_members(candidates.where(is_canonical), similarity)
    ).rows
    pairs = _join_tiles(
        _pair_tiles(members), texts, similarity, _all_links, _PAIR_SCHEMA
    )
    duplicate_pairs = candidates.where(~is_canonical).select(
        "original", "doc_id", F.lit(1.0)
    )
    return (
        pairs.union(duplicate_pairs)
        .groupBy("a", "b")
        .agg(F.max("jaccard").alias("jaccard"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each component, plus rows with a null id."""
    components = jaccard_components(docs, similarity)
    is_duplicate = F.col("doc_id") != F.col("component_id")
    duplicate_ids = MaterializedTable(
        components.where(is_duplicate).select("doc_id")
    ).rows
    deduplicated = docs.join(
        broadcast_if_small(duplicate_ids, duplicate_ids.count()), "doc_id", "left_anti"
    )
    return deduplicated.to(docs.schema)


def shingle_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``length``-word shingles."""
    word_hashes, word_counts = hash_words(texts)
    shingles = window_hashes(word_hashes, length)
    doc_shingles = []
    for start, count in zip(
        sizes_to_offsets(word_counts).tolist(), word_counts.tolist(), strict=False
    ):
        if count >= length:
            doc_shingles.append(distinct(shingles[start : start + count - length + 1]))
        else:
            doc_shingles.append(
                window_hashes(word_hashes[start : start + count], max(count, 1))
            )
    return doc_shingles


def _compute_profiles(
    texts: DataFrame, similarity: SimilaritySettings
) -> MaterializedTable:
    if not 0 < similarity.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    text_bytes = total_text_bytes(texts)
    extract_keys = partial(_shingle_keys, similarity)
    build_profiles = partial(_build_slice_profiles, similarity)
    return MaterializedTable(
        map_shared_keys(
            repartition_if_small(texts, text_bytes),
            extract_keys,
            build_profiles,
            _PROFILE_SCHEMA,
            text_bytes,
            BYTES_PER_WORD,
        )
    )


def _shingle_keys(similarity: SimilaritySettings, rows: pa.RecordBatch) -> SliceKeys:
    doc_shingles = shingle_sets(to_utf8_bytes(rows["text"]), similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    hashes = np.concatenate(doc_shingles)

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.append(values, GOLDEN_RATIO_64), sizes_to_offsets(sizes)
        )[:-1].view(np.int64)

    ids = rows["doc_id"].to_pylist()
    context = (
        ids,
        rows["version"].to_numpy(),
        sizes,
        sum_per_doc(hashes),
        sum_per_doc(mix64(hashes)),
    )
    return SliceKeys(hashes, sizes_to_segment_ids(sizes), context)


def _build_slice_profiles(
    similarity: SimilaritySettings, shared: SharedKeys, ids, versions, sizes, *sums
) -> pa.Table:
    """Build each document's profile: shingle count, 128-bit set fingerprint and blocking keys.

    ``n_own`` counts the shingles unique to the document. ``typicality`` is the mean log frequency
    of all its shingles, which is highest for the source text of a near-duplicate cluster.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    min_overlap = np.maximum(-(-sizes * numerator // denominator), 1)
    shared_counts = np.bincount(shared.holders, minlength=len(sizes))
    # Prefix filter: the min_overlap - 1 most frequent shingles cannot meet the threshold alone.
    prefix_lengths = np.maximum(shared_counts - (min_overlap - 1), 0)
    prefix_indices = radix_argsort(*shared)[
        ranges(sizes_to_offsets(shared_counts)[:-1], prefix_lengths)
    ]

    doc_indices = shared.holders[prefix_indices]
    block_ids = shared.leaders[prefix_indices]
    is_run_start = run_start_mask(doc_indices, block_ids)
    offsets = sizes_to_offsets(
        np.bincount(doc_indices[is_run_start], minlength=len(sizes))
    )
    blocks = pa.ListArray.from_arrays(offsets, block_ids[is_run_start])
    log_freq_sums = np.bincount(shared.holders, np.log(shared.counts), len(sizes))
    freq_stats = {
        "n_own": sizes - shared_counts,
        "typicality": log_freq_sums / np.maximum(sizes, 1),
    }
    columns = [
        pa.array(ids, pa.int64()),
        versions,
        sizes,
        *sums,
        *freq_stats.values(),
        blocks,
    ]
    return pa.table(
        columns, ["doc_id", "version", *_FINGERPRINT_COLUMNS, *freq_stats, "blocks"]
    )


def _with_canonical_ids(profiles: DataFrame) -> DataFrame:
    """Return candidate documents, with the smallest id per shingle set as ``original``."""
    candidates = profiles.where((F.size("blocks") > 0) & F.isnotnull("doc_id"))
    canonical_ids = candidates.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("original")
    )
    return lookup_join(
        candidates, canonical_ids, _FINGERPRINT_COLUMNS, lookup_rows=candidates.count()
    )


def _find_components(
    candidates: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    is_canonical = F.col("doc_id") == F.col("original")
    duplicate_links = (
        candidates.where(~is_canonical).select("doc_id", "original").toDF("a", "b")
    )
    with MaterializedTable(
        _block_members(candidates.where(is_canonical), similarity)
    ) as members:
        links = _join_tiles(
            _shard_tiles(members), texts, similarity, _connecting_links, _LINK_SCHEMA
        )
        components = connected_components(duplicate_links.union(links))
        sharded_members = members.where(F.col("shards") > 1)
        if sharded_members.isEmpty():
            return components
        tiles = _outlier_tiles(sharded_members, components, similarity)
        links = _join_tiles(tiles, texts, similarity, _connecting_links, _LINK_SCHEMA)
        return connected_components(components.toDF("a", "b").union(links))


def _shard_count(weight: Column, similarity: SimilaritySettings) -> Column:
    return F.ceil(weight / similarity.tile_shingles)


def _assign_shard(shard_count_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), shard_count_col)


def _all_shard_ids(shard_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(shard_count_col) - 1)


def _block_members(
    canonical_docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return a row per document and shared ``block``, with the block's ``shards`` and ``pivot``.

    A document is pruned from a block if it could not meet the threshold even against the member
    with the fewest unique shingles. Duplicate rows collapse to one member, flagged ``is_repeated``.
    """
    num_shingles = F.col("n_shingles")
    exploded = canonical_docs.withColumn("block", F.explode(F.array_distinct("blocks")))
    members = exploded.groupBy("block", "doc_id", "version", num_shingles).agg(
        F.min("n_own").alias("n_own"),
        F.max("typicality").alias("typicality"),
        (F.count("*") > 1).alias("is_repeated"),
    )
    members = members.withColumn("weight", num_shingles + DOCUMENT_WEIGHT)
    block_stats = members.groupBy("block").agg(
        F.count("*").alias("members"),
        _shard_count(F.sum("weight"), similarity).alias("shards"),
        F.max_by("doc_id", "typicality").alias("pivot"),
        F.min("n_own").alias("fewest_own"),
    )
    shared_blocks = MaterializedTable(block_stats.where(F.col("members") > 1)).rows
    numerator, denominator = similarity.ratio.as_integer_ratio()
    can_meet_threshold = denominator * (num_shingles - F.col("n_own")) >= numerator * (
        num_shingles + F.col("fewest_own")
    )
    return lookup_join(
        members, shared_blocks, ["block"], lookup_rows=shared_blocks.count()
    ).where(can_meet_threshold)


def _shard_tiles(members: DataFrame) -> DataFrame:
    """Build a self-join tile for each shard of a block.

    A split block is hash-partitioned with two seeds, and its pivot is replicated to every shard.
    This connects a near-duplicate cluster in one pass, whether its members are similar to each
    other or only to their source.
    """
    hashed_shards = F.array_distinct(
        F.array(_assign_shard("shards"), _assign_shard("shards", seed=1))
    )
    shard_ids = F.when(
        F.col("doc_id") == F.col("pivot"), _all_shard_ids("shards")
    ).otherwise(hashed_shards)
    num_shards = F.when(
        F.col("shards") > 1, F.col("shards") * SHARD_SPLIT_FACTOR
    ).otherwise(1)
    tiles = members.withColumn("shards", num_shards).withColumn(
        "shard", F.explode(shard_ids)
    )
    return tiles.withColumns(
        {"stray_shard": F.lit(0), "is_stray": F.lit(False), "group": F.col("doc_id")}
    )


def _outlier_tiles(
    members: DataFrame, components: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build tiles that compare each split block's outliers with all of its shards.

    An outlier is a member outside the block's largest group so far. Any link missed by the shard
    self-joins that would change a component has an outlier at one end.
    """
    labelled = members.join(components, F.col("doc_id") == F.col("node"), "left")
    labelled = MaterializedTable(
        labelled.withColumn("group", F.coalesce("component", "doc_id"))
    ).rows
    group_weights = labelled.groupBy("block", "group").agg(
        F.sum("weight").alias("weight")
    )
    block_stats = group_weights.groupBy("block").agg(
        F.max(F.struct("weight", "group")).group.alias("largest"),
        _shard_count(F.sum("weight") - F.max("weight"), similarity).alias(
            "stray_shards"
        ),
    )
    outlier_blocks = MaterializedTable(
        block_stats.where(F.col("stray_shards") > 0)
    ).rows
    members = lookup_join(
        labelled, outlier_blocks, ["block"], lookup_rows=outlier_blocks.count()
    )

    def build_join_side(
        rows: DataFrame, hashed_col: str, replicated_col: str
    ) -> DataFrame:
        sharded = rows.withColumn(hashed_col, _assign_shard(f"{hashed_col}s"))
        sharded = sharded.withColumn(
            replicated_col, F.explode(_all_shard_ids(f"{replicated_col}s"))
        )
        return sharded.withColumn("is_stray", F.lit(hashed_col == "stray_shard"))

    outliers = members.where(F.col("group") != F.col("largest"))
    return build_join_side(outliers, "stray_shard", "shard").unionByName(
        build_join_side(members, "shard", "stray_shard")
    )


def _pair_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each shard of a block with itself and with every later shard."""
    own_shard = _assign_shard("shards")
    other_shard = F.col("other")
    replicated = members.withColumn("other", F.explode(_all_shard_ids("shards")))
    tile_columns = {
        "shard": F.least(own_shard, other_shard),
        "stray_shard": F.greatest(own_shard, other_shard),
    }
    return replicated.withColumns(
        {**tile_columns, "is_stray": own_shard > other_shard, "group": F.col("doc_id")}
    )


def _join_tiles(
    tiles: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    find_links: Callable[[SimilaritySettings, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Join tiles to their texts and apply ``find_links``, batching small tiles into bundles."""
    totals = tiles.agg(
        F.count("*"), F.coalesce(F.sum("weight"), F.lit(0)), F.max("is_repeated")
    )
    num_rows, total_weight, has_duplicate_rows = totals.first()
    num_partitions = shuffle_partitions(texts.sparkSession)
    num_bundles = num_partitions * max(
        1, math.ceil(total_weight / similarity.tile_shingles / num_partitions)
    )
    tiles = tiles.select("doc_id", "version", *_TILE_KEYS, "is_stray", "group")
    tile_texts = texts.join(broadcast_if_small(tiles, num_rows), ["doc_id", "version"])
    if has_duplicate_rows:
        tile_texts = tile_texts.distinct()
    first_bundle = F.pmod(F.xxhash64("block", "stray_shard"), F.lit(num_bundles))
    bundled = tile_texts.withColumn(
        "target", (first_bundle + F.col("shard")) % num_bundles
    )
    schema_ddl = from_arrow_schema(schema).toDDL()
    return exchange.apply_by_target(
        bundled, partial(find_links, similarity), num_partitions, schema_ddl
    )


def _connecting_links(similarity: SimilaritySettings, bundle: pa.Table) -> pa.Table:
    """Return a link from each merged group to the group it was merged into."""
    links = [np.empty((2, 0), np.int64)]
    for initial_groups, join in _iter_tile_joins(similarity, bundle, merges=True):
        links.append(
            np.stack([initial_groups, join.groups])[:, initial_groups != join.groups]
        )
    return pa.table(list(np.concatenate(links, axis=1).copy()), schema=_LINK_SCHEMA)


def _all_links(similarity: SimilaritySettings, bundle: pa.Table) -> pa.Table:
    links = [
        link
        for _, join in _iter_tile_joins(similarity, bundle, merges=False)
        for link in join.links
    ]
    return pa.Table.from_struct_array(pa.array(links, pa.struct(_PAIR_SCHEMA)))


def _iter_tile_joins(
    similarity: SimilaritySettings, bundle: pa.Table, merges: bool
) -> Iterator[tuple[np.ndarray, SignatureJoin]]:
    """Yield the initial group ids and the completed join for each tile in a bundle."""
    bundle = bundle.sort_by([(name, "ascending") for name in _TILE_KEYS])
    texts = to_utf8_bytes(bundle["text"])
    groups = bundle["group"]
    is_outlier = bundle["is_stray"]
    for start, count in zip(
        *runs(*(bundle[name].to_numpy() for name in _TILE_KEYS)), strict=True
    ):
        tile = slice(start, start + count)
        initial_groups, side_mask = groups[tile].to_numpy(), is_outlier[tile].to_numpy()
        doc_shingles = shingle_sets(texts[tile], similarity.shingle_words)
        join = SignatureJoin(doc_shingles, initial_groups, similarity.ratio, merges)
        trees = [
            join.tree(np.flatnonzero(mask))
            for mask in (side_mask, ~side_mask)
            if mask.any()
        ]
        join.traverse(trees[0], trees[-1])
        yield initial_groups, join
