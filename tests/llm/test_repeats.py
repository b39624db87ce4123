"""Tests for suffix array substring deduplication against a brute-force sliding window reference."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from cartload.llm import difference_cover, queries, repeats, sample_sort
from cartload.llm.tables import read_table
from tests.llm.corpus import (
    replace_random_words,
    reference_repeats,
    generate_text,
    table,
)


def collect_removals(spark, texts, length=100):
    deduplicated = repeats.remove_duplicate_substrings(
        table(spark, texts.items()), length
    ).collect()
    return {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in deduplicated
    }


@pytest.fixture
def small_buckets(monkeypatch):
    """Lower the size limits so that small inputs need multiple blocks, buckets and passes."""
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(repeats, "MIN_SCRATCH_BYTES", 300_000)
    monkeypatch.setattr(sample_sort, "RECORDS_PER_BUCKET", 700)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in reference_repeats(texts, 100).items()
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )


def test_overlaps_boundaries_and_hot_keys_match_brute_force_across_buckets(
    spark, small_buckets
):
    passage = generate_text(1, 60)
    ascii_text = generate_text(2, 80).encode("ascii", "ignore").decode()
    texts = [
        f"<{ascii_text[:99]}>",
        f"[{ascii_text[:99]}]",
        f"<{ascii_text[200:300]}>",
        f"[{ascii_text[200:300]}]",
        passage[:60],
        passage[60:120],
        "a" * 5000,
        "ab" * 1500 + "c",
        "é" * 51,
        "\0" * 150,
        None,
        "",
        *(
            f"{generate_text(10 + seed, seed)} {passage} {generate_text(90 + seed, 9)}"
            for seed in range(50)
        ),
        *(replace_random_words(generate_text(3, 300), seed, 6) for seed in range(12)),
        *(f"{seed}{'-' * (100 + seed)}{seed}" for seed in range(70)),
        *[generate_text(4, 50)] * 40,
        generate_text(5, 20_000) + passage,
    ]
    texts = {(37 * i) % 1009 - 500: text for i, text in enumerate(texts)}
    assert collect_removals(spark, texts) == reference_repeats(texts, 100)


@pytest.mark.parametrize("length", [5, 14])
def test_custom_min_lengths_match_brute_force_on_binary_alphabet(
    spark, small_buckets, length
):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(300))) for doc_id in range(40)
    }
    assert collect_removals(spark, texts, length) == reference_repeats(texts, length)


def test_recursive_ranking_sorts_suffixes_across_blocks(spark, small_buckets):
    rng, depth = np.random.default_rng(0), 120
    blocks = [
        rng.choice([1, 2], size, p=[0.98, 0.02]).astype(np.uint8)
        for size in (900, 901, 902)
    ]
    encoded_blocks = [
        difference_cover.encode_block(
            block_id, symbols, np.arange(len(symbols)) <= len(symbols) - depth
        )
        for block_id, symbols in enumerate(blocks)
    ]
    blocks_df = spark.createDataFrame(pa.concat_tables(encoded_blocks))
    level = difference_cover.RecursionLevel(
        blocks_df, 3, 256, 2703, 2346, 3, depth, 1 << 30
    )
    buckets = level.buckets(level.wanted)
    replies = difference_cover.rank_suffixes(level, buckets).rows.toArrow()

    ranked = []
    for block_id, symbols in enumerate(blocks):
        block_replies = replies.filter(pa.compute.field("target") == block_id)
        for offset, rank in zip(
            *sample_sort.decode_replies(block_replies, buckets), strict=True
        ):
            ranked.append((int(rank), symbols[offset : offset + depth].tobytes()))
    prefixes_by_rank = [prefix for _, prefix in sorted(ranked)]
    assert len(prefixes_by_rank) == level.wanted
    assert prefixes_by_rank == sorted(prefixes_by_rank)
    assert len(set(ranked)) == len(dict(ranked))


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    text = generate_text(1, 40)
    rows = [
        (None, text, "a", 0),
        (2, text, "b", 0),
        (2, text, "b", 0),
        (5, text, "c", 0),
    ]
    docs = table(spark, rows, "doc_id long, text string, start string, kept int")
    deduplicated = repeats.remove_duplicate_substrings(docs)
    assert deduplicated.columns == ["doc_id", "text", "start", "kept", "removed"]
    actual = sorted(
        (row.start, bytes(row.kept).decode()) for row in deduplicated.collect()
    )
    assert actual == [("a", text), ("b", text), ("b", text), ("c", "")]


def test_empty_input_returns_no_rows(spark):
    assert collect_removals(spark, {}) == {}


def test_periodic_texts_near_min_length_match_brute_force(spark):
    rng, texts = random.Random(0), {}
    for doc_id in range(600):
        period = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 70))
        )
        size = 100 + len(period) + rng.choice([-1, 0, 1, 30, 700])
        texts[doc_id] = generate_text(doc_id, rng.randrange(3)) + (period * 900)[:size]
    assert collect_removals(spark, texts) == reference_repeats(texts, 100)


def test_span_removal_expands_to_utf8_character_boundaries(spark):
    passage = generate_text(1, 40)
    deduplicated = repeats.remove_duplicate_substrings(
        table(spark, [(1, f"é{passage}😀"), (2, f"aũ{passage}😁z"), (3, None)])
    )
    actual = (
        deduplicated.orderBy("doc_id")
        .select(repeats.remove_spans(deduplicated.text, deduplicated.removed))
        .collect()
    )
    assert actual == [(f"é{passage}😀",), ("az",), (None,)]
