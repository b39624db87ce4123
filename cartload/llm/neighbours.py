"""Approximate maximum inner product search over a sharded graph index.

Each vector is assigned to exactly one shard by hashing its id, so shards are balanced regardless of
the vector distribution. Queries are grouped into blocks, each block is sent to every shard, and the
per-shard results are merged into a global top-k.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.llm import exchange
from cartload.llm.arrays import sizes_to_offsets, ranges, runs, radix_argsort
from cartload.llm.proximity_graph import (
    NO_NODE,
    GraphSettings,
    build_graph,
    search_graph,
)
from cartload.operators.skew import broadcast_if_small
from cartload.session import MAX_TASKS
from cartload.workspace import MaterializedTable

_INDEX_SCHEMA = "shard long, vector array<double>, ids array<long>, edges array<int>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 8192,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index each ``vec_id`` and ``embedding``, and return a materialized table of graph nodes.

    Each node has a ``shard``, a ``vector``, the ``ids`` that share that vector, and its ``edges``.
    Rows with a null id are dropped, as are vectors that are null, empty or all zero or that contain
    a null or non-finite value. Vectors of different dimensions go to different shards. Rows are
    deduplicated, other columns are ignored, and empty input returns an empty index.
    """
    shards, shard_count = _assign_groups(
        _filter_valid_embeddings(embeddings), shard_rows, "target"
    )
    build = partial(_build_shard, settings)
    return MaterializedTable(
        exchange.apply_by_target(
            shards, build, _task_count(shard_count), f"node int, {_INDEX_SCHEMA}"
        )
    ).rows


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 80,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the top ``k`` neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and the double-precision inner
    product as ``score``. Ties are broken by the smaller id. If fewer than ``k`` candidates have the
    query's dimension, all are returned. Duplicate ids are returned once, with their best score.
    Queries that would be invalid for indexing return no rows.
    """
    blocks, block_count = _assign_groups(
        _filter_valid_embeddings(queries), block_rows, "block"
    )
    nodes = index.withColumn("length", F.size("vector"))
    shard_count = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def replicate(
        rows: DataFrame, other: DataFrame, group_col: str, group_count: int
    ) -> DataFrame:
        """Replicate rows to every shard or block in ``other`` with the same vector dimension."""
        group_ranges = other.groupBy("length").agg(
            F.min(group_col).alias("first"), F.max(group_col).alias("last")
        )
        matched = rows.join(broadcast_if_small(group_ranges, group_count), "length")
        return matched.withColumn(group_col, F.explode(F.sequence("first", "last")))

    search_input = replicate(nodes, blocks, "block", block_count).unionByName(
        replicate(blocks, nodes, "shard", shard_count), allowMissingColumns=True
    )
    search_input = search_input.withColumn(
        "target", F.col("block") * shard_count + F.col("shard")
    )
    search = partial(_search_shard, k, max(beam, k + 1))
    matches = exchange.apply_by_target(
        search_input, search, _task_count(shard_count * block_count), _MATCH_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _task_count(group_count: int) -> int:
    return min(max(group_count, 1), MAX_TASKS)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    vector = F.col("embedding").cast("array<double>").alias("vector")
    valid_df = embeddings.select(F.col("vec_id").cast("long"), vector).filter(
        F.isnotnull("vec_id")
    )
    valid_df = valid_df.filter(
        F.forall("vector", is_finite) & F.exists("vector", lambda value: value != 0)
    )
    return valid_df.withColumn("length", F.size("vector"))


def _assign_groups(
    rows: DataFrame, group_size: int, group_col: str
) -> tuple[DataFrame, int]:
    """Hash-partition vectors of the same dimension into groups of about ``group_size``.

    Return the rows with a zero-based group id in ``group_col``, and the number of groups.
    """
    lengths = rows.groupBy("length").agg(
        F.ceil(F.count("*") / group_size).alias("groups")
    )
    # Safe to collect: the number of distinct dimensions is at most the largest dimension.
    group_counts = dict(sorted(lengths.collect()))
    offsets = sizes_to_offsets(np.array(list(group_counts.values()), int)).tolist()
    group_ids = [
        F.when(
            F.col("length") == length,
            offset + F.pmod(F.xxhash64("vec_id"), F.lit(count)),
        )
        for (length, count), offset in zip(group_counts.items(), offsets, strict=False)
    ]
    return (
        rows.withColumn(group_col, F.coalesce(*group_ids, F.lit(0).cast("long"))),
        offsets[-1],
    )


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )


def _build_shard(settings: GraphSettings, rows: pa.Table) -> pa.Table:
    """Build a shard's graph, with one node per distinct vector.

    Nodes are ordered by descending norm bucket, and randomly within each bucket.
    """
    vectors, inverse = np.unique(
        _to_matrix(rows["vector"]), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(vectors))
    norm_buckets = np.rint(
        16 * np.log2(np.hypot.reduce(np.abs(vectors[order]), axis=1))
    )
    order = order[np.argsort(-norm_buckets, kind="stable")]
    vectors = vectors[order]
    nodes = np.argsort(order)[inverse]
    nodes, ids = np.unique(np.stack([nodes, rows["vec_id"].to_numpy()]), axis=1)
    return pa.table(
        {
            "node": np.arange(len(vectors), dtype=np.int32),
            "shard": np.full(len(vectors), exchange.get_target(rows)),
            "vector": _to_list_array(vectors),
            "ids": pa.ListArray.from_arrays(sizes_to_offsets(np.bincount(nodes)), ids),
            "edges": _to_list_array(build_graph(vectors, settings)),
        }
    )


def _search_shard(k: int, beam: int, meeting: pa.Table) -> pa.Table:
    shard = meeting.filter(meeting["node"].is_valid()).sort_by("node")
    block = meeting.filter(meeting["node"].is_null())
    vectors = _to_matrix(shard["vector"])
    queries = _to_matrix(block["vector"])
    query_ids = block["vec_id"].to_numpy()
    id_lists = shard["ids"].combine_chunks()
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    # Only a node's first k + 1 ids can reach the top k, even if one is the query's own id.
    id_counts = np.minimum(np.diff(offsets), k + 1)

    batch_results = []
    for batch, nodes in search_graph(
        vectors, _to_matrix(shard["edges"]), queries, beam
    ):
        # The beam is ranked in single precision, so rescore extra candidates in double precision.
        nodes = nodes[:, : 2 * (k + 1)]
        query_idx = np.nonzero(nodes != NO_NODE)[0]
        nodes = nodes[nodes != NO_NODE]
        scores = (vectors[nodes] * queries[batch][query_idx]).sum(axis=1)
        counts = id_counts[nodes]
        candidate_ids = ids[ranges(offsets[nodes], counts)]
        batch_results.append(
            _top_k_per_query(
                query_ids[batch][query_idx].repeat(counts),
                candidate_ids,
                scores.repeat(counts),
                k,
            )
        )
    top_k = _top_k_per_query(*map(np.concatenate, zip(*batch_results, strict=True)), k)
    return pa.table(list(top_k), ["query_id", "vec_id", "score"])


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
):
    """Return the top ``k`` distinct ids for each query, excluding the query's own id."""
    _, score_ranks = np.unique(-scores, return_inverse=True)
    order = radix_argsort(query_ids, ids, score_ranks)
    order = order[runs(query_ids[order], ids[order])[0]]
    order = order[query_ids[order] != ids[order]]
    order = order[radix_argsort(query_ids[order], score_ranks[order])]
    run_starts, counts = runs(query_ids[order])
    order = order[ranges(run_starts, np.minimum(counts, k))]
    return query_ids[order], ids[order], scores[order]
