"""Tests for weighted, capped source targets and the copy counts sampled to meet them."""

import pytest
from pyspark.sql import functions as F

from cartload.llm import mixing, queries
from cartload.operators import skew
from tests.llm.corpus import table

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    """Allocate targets by weight, capping each at twice its source size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in names if name not in capped)
        targets = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in names
            if name not in capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in targets if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_mix_approximates_capped_and_redistributed_targets(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    counts = {"B": 100, "a": 9000, "b": 3000, "￿": 700, "😀": 2000, None: 4000}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "one\ttwo  three", source) for doc_id, source in enumerate(sources)
    ]
    plan = queries.mix_plan(
        table(spark, [*rows, (-1, None, "c"), (-2, " ", "c")], DOCS_SCHEMA)
    )

    expected = reference_targets(
        {"c": 0} | {source: 3 * count for source, count in counts.items()}
    )
    source_stats = plan.groupBy("source", "source_size", "target").agg(
        F.min("copies"), F.max("copies"), F.sum("copies")
    )
    for (
        source,
        size,
        target,
        min_copies,
        max_copies,
        total_copies,
    ) in source_stats.collect():
        assert target == pytest.approx(expected.pop(source))
        assert 3 * total_copies == pytest.approx(target, rel=0.05)
        assert min_copies == int(target / max(size, 1))
        assert max_copies <= min(min_copies + 1, 2)
    assert not expected


def test_sample_mix_is_deterministic(spark, sample_dir):
    first_run, second_run = (
        sorted(queries.source_mix(spark, sample_dir).collect()) for _ in range(2)
    )
    assert first_run == second_run
    targets = reference_targets({row.source: row.source_size for row in first_run})
    assert all(row.target == pytest.approx(targets[row.source]) for row in first_run)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in first_run)
    for source, target in targets.items():
        sampled_size = sum(row.taken for row in first_run if row.source == source)
        assert sampled_size == pytest.approx(target, rel=0.1)


def test_named_weights_emit_numbered_copies_with_all_columns(spark):
    long_text = "word " * 100_000
    rows = [
        (1, long_text, "a", "x"),
        (1, long_text, "a", "x"),
        (None, long_text, None, "y"),
        (3, long_text, "b", "z"),
    ]
    docs = table(spark, rows, f"{DOCS_SCHEMA}, rate string")
    targets = mixing.source_targets(docs, mixing.named_weights({"a": 1, None: 1}))
    mix = mixing.explode_copies(mixing.plan_mix(docs, targets))
    assert sorted(mix.select("rate", "copy").collect()) == [
        ("x", 0),
        ("x", 0),
        ("y", 0),
        ("y", 1),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.explode_copies(queries.mix_plan(table(spark, [], DOCS_SCHEMA))).collect()
        == []
    )


def test_duplicate_rows_are_reported_separately_and_sampled_at_most_twice(
    spark, tmp_path
):
    rows = (
        [(1, "one two", "a")] * 3
        + [(None, "three four", "a")] * 2
        + [(2, None, "b")] * 2
    )
    table(spark, rows, DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    mix = queries.source_mix(spark, str(tmp_path)).collect()
    assert len(mix) == len(rows)
    assert all(row.taken in (row.size, 2 * row.size) for row in mix)
