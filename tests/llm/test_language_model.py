"""Tests for language model token counts, gradients and held-out scores against a unigram baseline."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartload.llm import language_model, queries, recurrent
from cartload.llm.language_model import TrainingSettings, score_documents
from cartload.llm.recurrent import END, Network
from cartload.llm.tables import read_table
from tests.llm.corpus import reference_words, generate_text, table


def assert_matches_baseline(scores, rows, is_held_out):
    tokenized_docs = [(doc_id, [*reference_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert len(scores) == len(rows)
    for row in scores:
        tokens = dict(tokenized_docs)[row.doc_id]
        n_in_vocab = sum(counts[token] > 0 for token in tokens)
        assert row[1:5] == (
            is_held_out(row.doc_id),
            len(tokens),
            n_in_vocab,
            smoothed_total - len(counts) - 1,
        )
        log_probs = [
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        ]
        assert row.base_score == pytest.approx(math.fsum(log_probs), rel=1e-10)
        assert row.score <= 0


@pytest.fixture
def network():
    model = Network(np.array([1, 2, 3]), width=4)
    model.parameters = np.random.default_rng(0).normal(0, 0.7, len(model.parameters))
    return model


def test_model_beats_unigram_baseline_on_held_out_sample(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    scores = queries.language_model_scores(spark, sample_dir).collect()
    assert_matches_baseline(
        scores, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    held_out = [row for row in scores if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.1


def test_parameter_averaging_learns_word_order_and_scores_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 100)
    phrase = "one two three four five six "
    rows = [(doc_id, phrase * 12 + generate_text(doc_id, 5)) for doc_id in range(300)]
    rows += [
        (300, None),
        (300, None),
        (301, " \n"),
        (None, "ONE É"),
        (-3, generate_text(1, 20_000)),
    ]
    rows += [(-1, phrase * 5), (-2, " ".join(reversed((phrase * 5).split())))]
    settings = TrainingSettings(first_phase=2000, growth=2, shard_tokens=3000)
    scores = score_documents(
        table(spark, rows).withColumn("row", F.lit(0)), F.col("doc_id") < 0, settings
    )
    scores = scores.collect()
    assert_matches_baseline(scores, rows, lambda doc_id: doc_id is None or doc_id < 0)
    scores_by_id = {row.doc_id: row for row in scores}
    assert scores_by_id[-1].score > scores_by_id[-1].base_score / 4
    assert scores_by_id[-2].score < scores_by_id[-2].base_score


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_scores_documents_with_empty_training_set(spark, rows):
    assert_matches_baseline(
        score_documents(table(spark, rows), F.lit(True)).collect(), rows, lambda _: True
    )


def test_sequence_probabilities_sum_to_one(network):
    sequences = np.array(list(itertools.product(range(6), repeat=3)), np.uint16)
    stream = np.column_stack([sequences, np.full(len(sequences), END)]).ravel()
    log_probs = network.log_probabilities(stream, np.tile([3, 1], len(sequences)))
    assert np.exp(log_probs[::2]).sum() == pytest.approx(1, rel=1e-5)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch
):
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, 6, length), END) for length in (70, 0, 9, 33)
    ]
    individual_scores = [
        network.log_probabilities(seq, np.array([len(seq)]))[0] for seq in sequences
    ]
    monkeypatch.setattr(recurrent, "SCORING_TOKENS", 8)
    batched_scores = network.log_probabilities(
        np.concatenate(sequences), np.array([*map(len, sequences)])
    )
    assert batched_scores == pytest.approx(individual_scores, rel=1e-5)


def test_backpropagation_matches_finite_differences(network):
    symbols = np.random.default_rng(2).integers(0, 6, (8, 3))
    inputs = symbols[:-1]
    targets = symbols[1:]
    state = np.full((4, 3), 0.3)

    def loss(parameters):
        weights = network._split(parameters)
        return -network._log_likelihoods(
            weights, network._forward(weights, inputs, state), targets
        ).sum()

    steps = 1e-6 * np.eye(len(network.parameters))
    expected = [
        (loss(network.parameters + step) - loss(network.parameters - step)) / 2e-6
        for step in steps
    ]
    weights = network._split(network.parameters)
    gradient = network._gradient(
        weights, network._forward(weights, inputs, state), inputs, targets
    )
    assert gradient == pytest.approx(expected, abs=1e-6)
