"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartload.llm import queries
from cartload.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
    shingle_sets,
)
from cartload.llm.signature_tree import SignatureJoin
from cartload.llm.tables import read_table
from tests.llm.corpus import (
    replace_random_words,
    reference_components,
    reference_pairs,
    generate_text,
    table,
)


def collect_components(components):
    return {
        row.doc_id: (row.n_shingles, row.component_id) for row in components.collect()
    }


def run_similarity_join(texts):
    shingles = shingle_sets([text.encode() for text in texts], 5)
    join = SignatureJoin(shingles, np.arange(len(texts)), Fraction(3, 4))
    tree = join.tree(np.arange(len(texts)))
    join.traverse(tree, tree)
    return join


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_components(
        queries.jaccard_components(spark, sample_dir)
    ) == reference_components(texts)


@pytest.mark.parametrize("tile_shingles", [500_000, 2_000])
def test_clusters_chains_and_boilerplate_match_brute_force(spark, tile_shingles):
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 100)
    chain = generate_text(3, 400).split()
    texts = [
        *(replace_random_words(base, seed, 1 + seed % 4) for seed in range(90)),
        base,
        *(
            f"{boilerplate} {generate_text(100 + seed, 12 + seed % 15)}"
            for seed in range(60)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *[generate_text(4, 30)] * 90,
        generate_text(5, 20_000),
        replace_random_words(generate_text(5, 20_000), 0, 300),
    ]
    texts = {(37 * i) % 1009 - 500: text for i, text in enumerate(texts)}
    settings = SimilaritySettings(tile_shingles=tile_shingles)
    actual = collect_components(
        jaccard_components(table(spark, texts.items()), settings)
    )
    assert actual == reference_components(texts)


def test_pairs_include_all_edges_between_equivalence_classes_across_tiles(spark):
    base = generate_text(1, 120)
    chain = generate_text(3, 300).split()
    texts = [
        *(replace_random_words(base, seed, 1 + seed % 4) for seed in range(60)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 200, 5)),
        *[base] * 20,
        *(None, "", "Two WORDS", "two words"),
    ]
    texts = {(37 * i) % 1009 - 500: text for i, text in enumerate(texts)}
    docs = table(spark, [*texts.items(), *texts.items(), (None, base)])
    pairs = jaccard_pairs(docs, SimilaritySettings(tile_shingles=4_000))
    assert sorted(pairs.collect()) == reference_pairs(texts)


def test_inclusive_threshold_and_shingling_edge_cases(spark):
    words = [f"w{i}" for i in range(104)]
    texts = {
        1: " ".join(words),
        2: " ".join(words[:79]),
        3: " ".join(words[26:]),
        4: None,
        5: "",
        6: " \t\n",
        7: "Two WORDS",
        8: "two\x0bwords ",
        9: "É",
        10: "é",
    }
    assert collect_components(jaccard_components(table(spark, texts.items()))) == {
        **{1: (100, 1), 2: (75, 1), 3: (74, 3), 4: (0, 4), 5: (0, 5), 6: (0, 6)},
        **{7: (1, 7), 8: (1, 7), 9: (1, 9), 10: (1, 10)},
    }


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(1, 50)
    rows = [
        ("x", 3, text),
        ("y", 1, text),
        ("y", 1, text),
        ("z", None, text),
        (None, 2, None),
    ]
    deduplicated = drop_near_duplicates(
        table(spark, rows, "component_id string, doc_id long, text string")
    )
    assert sorted(map(tuple, deduplicated.collect()), key=str) == sorted(
        rows[1:], key=str
    )


def test_heavily_duplicated_row_is_added_to_its_tile_once(spark):
    text = generate_text(1, 100)
    duplicates = spark.range(20_000).select(F.lit(1).cast("long"), F.lit(text))
    docs = table(
        spark, [(0, replace_random_words(text, 0, 1)), (2, generate_text(2, 100))]
    ).union(duplicates)
    component_sizes = jaccard_components(docs).groupBy("component_id").count()
    assert dict(component_sizes.collect()) == {0: 20_001, 2: 1}


@pytest.mark.parametrize("join", [jaccard_components, jaccard_pairs])
def test_empty_input_returns_no_components_or_pairs(spark, join):
    assert join(table(spark, [])).collect() == []


def test_near_duplicate_cluster_needs_one_comparison_per_duplicate():
    join = run_similarity_join(
        [replace_random_words(generate_text(1, 300), seed, 1) for seed in range(600)]
    )
    assert set(join.groups) == {0}
    assert join.comparisons == 599


def test_bitmap_filter_prunes_pairs_sharing_only_boilerplate():
    join = run_similarity_join(
        [
            f"{generate_text(1, 100)} own{seed} {generate_text(10 + seed, 25)}"
            for seed in range(600)
        ]
    )
    assert len(set(join.groups)) == 600
    assert join.comparisons == 0
