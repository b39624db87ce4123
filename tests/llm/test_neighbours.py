"""Tests for graph index recall against brute-force nearest neighbour search."""

import numpy as np
import pytest

from cartload.llm import queries
from cartload.llm.neighbours import build_index, search_index
from cartload.llm.tables import read_table
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results, vectors):
    """Return mean recall@20, asserting that the returned scores and ranks are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    recalls = []
    for query_id in ids[ids % 20 == 0]:
        scores = matrix @ np.array(vectors[query_id], float)
        ground_truth = [
            vec_id
            for vec_id in ids[np.lexsort((ids, -scores))][:21]
            if vec_id != query_id
        ][:20]
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        exact_scores = dict(zip(ids, scores, strict=True))
        assert [rank for rank, _, _ in neighbours] == list(range(1, 21))
        assert [score for _, _, score in neighbours] == pytest.approx(
            [exact_scores[vec_id] for _, vec_id, _ in neighbours]
        )
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        recalls.append(
            len({vec_id for _, vec_id, _ in neighbours} & set(ground_truth)) / 20
        )
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, sample_dir).collect(), dict(rows)
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "shape", ["uneven lengths", "copies", "near copies", "clusters"]
)
def test_recall_across_multiple_shards(spark, shape):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(4500, 48))
    if shape == "uneven lengths":
        matrix *= rng.lognormal(0, 0.7, (len(matrix), 1))
    elif shape == "clusters":
        matrix = 0.2 * matrix + matrix[rng.integers(0, 30, len(matrix))]
    else:
        matrix[::3] = matrix[1] + (shape == "near copies") * 0.02 * matrix[::3]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    df = table(spark, vectors.items(), VECTORS_SCHEMA)
    results = search_index(build_index(df), df.filter("vec_id % 20 = 0")).collect()
    assert compute_recall(results, vectors) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [-(2.0**120), 1.0]),
    ]
    excluded_rows = [
        (None, [9.0, 9.0]),
        (7, [1.0, 2.0, 3.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = table(spark, valid_rows + excluded_rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS shard", "0 AS vector"
    )
    results = search_index(
        build_index(df), df.filter("vec_id = 0 OR vec_id > 5")
    ).collect()
    assert sorted(results) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -(2.0**120))]


def test_results_are_independent_of_query_block_size(spark):
    df = table(
        spark,
        enumerate(np.random.default_rng(0).normal(size=(90, 4)).tolist()),
        VECTORS_SCHEMA,
    )
    index = build_index(df, shard_rows=30)
    single_block_results, multi_block_results = (
        search_index(index, df, 3, block_rows=size).collect() for size in (90, 20)
    )
    assert sorted(single_block_results) == sorted(multi_block_results)
    assert len(single_block_results) == 270


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, vectors):
    df = table(spark, vectors, VECTORS_SCHEMA)
    assert search_index(build_index(df), df).collect() == []
