"""Test distributed operators against brute-force results, using reduced size thresholds."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartload.operators import graph, skew
from cartload.operators.cumulative import (
    PRECEDING_FRAME,
    RUNNING_FRAME,
    UNBOUNDED_FRAME,
    CumulativeAggregate,
    with_cumulative,
)
from cartload.operators.itemsets import frequent_itemsets
from cartload.operators.similarity import choose_lsh_params, find_similar_sets
from cartload.session import MAX_ROWS_PER_TASK, MAX_TASKS, estimate_task_count
from tests.builders import rows, df_from_tuples


def members(spark, baskets):
    values = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return df_from_tuples(spark, values, "basket long, item long")


def random_baskets(sizes, items):
    rng = random.Random(0)
    return [
        rng.choices(range(items), weights=range(items, 0, -1), k=size) for size in sizes
    ]


def test_frequent_itemsets_finds_all_sizes(spark):
    baskets = random_baskets([2, 5, 9, 14] * 15, items=10)
    subset_counts = Counter(
        subset
        for items in baskets
        for size in range(2, 11)
        for subset in combinations(sorted(set(items)), size)
    )
    expected = sorted(
        (list(subset), count) for subset, count in subset_counts.items() if count >= 6
    )
    assert max(len(subset) for subset, _ in expected) >= 5
    assert (
        rows(frequent_itemsets(members(spark, baskets), "basket", "item", 6))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_KEY", 20)
    keys = [1] * 100 + [None] * 100 + [2] * 100 + list(range(10))
    left_df = df_from_tuples(
        spark, [(key, "same") for key in keys], "key long, text string"
    )
    lookup_df = df_from_tuples(
        spark, [(1, 10), (1, 11), (3, 30), (None, 0)], "key long, value long"
    )
    assert rows(skew.lookup_join(left_df, lookup_df, ["key"], how)) == rows(
        left_df.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_KEY", 1000)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 30_000, numPartitions=10).select(key)
    salted_df = skew.with_salt(
        skewed_df, ["key"], skew.find_hot_keys(skewed_df, ["key"])
    )
    assert (
        salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] <= 2000
    )


def test_blockwise_aggregates_match_window_functions(spark):
    rng = random.Random(0)
    positions = range(0, 300, 2)
    values = [
        (rng.choice("aab"), position, rng.choice([None, -3, 1, 8]))
        for position in positions
    ]
    df = df_from_tuples(
        spark, [*values, (None, 1, 5)], "key string, place long, value long"
    )
    aggregates = {
        "so_far": CumulativeAggregate(F.sum, F.col("value"), RUNNING_FRAME),
        "earlier": CumulativeAggregate(F.min, F.col("value"), PRECEDING_FRAME),
        "whole": CumulativeAggregate(F.max, F.col("value"), UNBOUNDED_FRAME),
    }
    window = Window.partitionBy("key").orderBy("place")
    window_columns = {
        name: agg_func("value").over(window.rowsBetween(*frame))
        for name, (agg_func, _, frame) in aggregates.items()
    }
    actual_df = with_cumulative(
        df, ["key"], ["place"], F.floor(F.col("place") / 7), **aggregates
    )
    assert rows(actual_df) == rows(df.withColumns(window_columns))


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), (200, 201), (201, 200), (202, 200), (300, 300)]
    actual = rows(
        graph.connected_components(df_from_tuples(spark, edges, "a long, b long"))
    )
    assert actual == [(node, 0) for node in range(100)] + [
        (200, 200),
        (201, 200),
        (202, 200),
    ]


def test_weighted_pagerank_on_star_graph(spark):
    edges_df = df_from_tuples(
        spark, [(0, 1, 3), (0, 2, 1)], "a long, b long, weight long"
    )
    actual = rows(graph.weighted_pagerank(edges_df, "weight", iterations=1))
    assert [row[:3] for row in actual] == [(0, 2, 4), (1, 1, 3), (2, 1, 1)]
    expected = [0.05 + 0.85 * share / 3 for share in (2, 0.75, 0.25)]
    assert [row[3] for row in actual] == pytest.approx(expected)


def test_graph_results_survive_loss_of_cache_and_shuffle_output(spark):
    edges_df = df_from_tuples(
        spark, [(0, 1, 1), (1, 2, 1)], "a long, b long, weight long"
    )
    results = [
        graph.connected_components(edges_df),
        graph.weighted_pagerank(edges_df, "weight", 2),
    ]
    expected = [rows(result) for result in results]

    java_context = spark.sparkContext._jsc
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [rows(result) for result in results] == expected


def test_task_count_scales_with_rows_in_multiples_of_core_count(spark):
    cores = spark.sparkContext.defaultParallelism
    rows_per_wave = cores * MAX_ROWS_PER_TASK
    counts = [
        estimate_task_count(spark, size)
        for size in (0, rows_per_wave, rows_per_wave + 1, 10**15)
    ]
    assert counts == [1, cores, 2 * cores, MAX_TASKS]


def test_find_similar_sets_has_exact_scores_and_high_recall(spark):
    rng = random.Random(0)
    item_pools = [rng.sample(range(300), 12) for _ in range(12)]
    sets = [
        set(rng.sample(pool, rng.randrange(4, 12)))
        for pool in item_pools
        for _ in range(8)
    ]
    sets += [set(range(2000)), set(range(500, 2000))]
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if min(len(sets[a]), len(sets[b])) >= 5
    }
    expected = {pair for pair in expected if pair[3] >= 0.5}
    actual = rows(
        find_similar_sets(members(spark, sets), "basket", "item", 0.5, min_size=5)
    )
    assert (
        set(actual) <= expected
        and len(set(actual)) == len(actual) >= 0.95 * len(expected) > 50
    )


def test_lsh_params_scale_with_set_count_and_bound_false_negative_rate():
    lsh_params = [choose_lsh_params(set_count, 0.5) for set_count in (10, 10**6, 10**9)]
    assert lsh_params == sorted(set(lsh_params))
    assert all((1 - 0.5**hashes) ** bands <= 0.01 for bands, hashes in lsh_params)
