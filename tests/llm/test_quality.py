"""Tests for quality classifier accuracy on held-out documents and scoring of edge cases."""

from pyspark.sql import functions as F

from cartload.llm import queries
from cartload.llm.quality import TrainingSettings, fit_classifier
from cartload.llm.tables import read_table
from tests.llm.corpus import generate_text, table

LABELS_SCHEMA = "doc_id long, label int"
FAST_TRAINING_CONFIG = TrainingSettings(steps=1500, max_examples=60)


def generate_corrupted_text(seed):
    """Generate low-quality text by uppercasing it and inserting exclamation marks."""
    return generate_text(seed, 40).upper().replace(" ", "!! ")


def test_predicts_held_out_labels(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir)
    held_out = scores.filter("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.98
    assert positive_rate_by_label[0] <= 0.15


def test_trains_on_edge_case_rows_and_scores_without_truncation(spark):
    examples = [
        (
            doc_id,
            (
                generate_text(doc_id, 40)
                if doc_id % 2
                else generate_corrupted_text(doc_id)
            ),
        )
        for doc_id in range(100)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(100)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (500, 1),
    ]
    docs = table(spark, [*examples, examples[0], (None, "x"), (500, None)])
    model = fit_classifier(
        docs, table(spark, labels, LABELS_SCHEMA), FAST_TRAINING_CONFIG
    )

    text_with_corrupted_tail = " ".join(
        [
            generate_text(900, 2000),
            *(generate_corrupted_text(seed) for seed in range(1000, 1500)),
        ]
    )
    texts = [
        generate_text(901, 30),
        generate_corrupted_text(902),
        text_with_corrupted_tail,
        None,
        "",
        "😀",
    ]
    unseen_docs = table(
        spark,
        [(text, "old", i) for i, text in enumerate(texts)],
        "text string, score string, at int",
    )
    scored = model.score(unseen_docs).orderBy("at").collect()
    assert [row.predicted for row in scored[:3]] == [1, 0, 0]
    assert scored[3].score == scored[4].score
    assert all(0 <= row.score <= 1 for row in scored)


def test_predicts_positive_with_empty_training_set(spark):
    model = fit_classifier(
        table(spark, []), table(spark, [], LABELS_SCHEMA), FAST_TRAINING_CONFIG
    )
    assert model.score(table(spark, [(1, "text")])).collect() == [(1, "text", 0.5, 1)]
    assert model.score(table(spark, [])).collect() == []
