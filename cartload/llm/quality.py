"""A fastText-style quality classifier on averaged subword embeddings (Joulin et al., 2017).

Words and character n-grams are hashed to rows of an embedding table. A document's embeddings are
mean-pooled, and a softmax layer converts the result to class probabilities. Both layers are
trained with SGD on a bounded sample; scoring takes a single pass with no shuffle.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm import exchange
from cartload.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, runs
from cartload.llm.text import slice_batches, to_utf8_bytes, hash_words
from cartload.operators.skew import broadcast_if_small

NUM_CLASSES = 2
# Special tokens. END_TOKEN ends every text, so its weight in the mean encodes the text length.
# ECHO_TOKEN replaces a word equal to the previous one, a pattern that mean pooling would lose.
END_TOKEN, ECHO_TOKEN = 0, 1
# AdaGrad's initial sum of squared gradients, which prevents overfitting to rare n-grams.
INITIAL_ACCUMULATOR_VALUE = 1e-3


@dataclass(frozen=True)
class SubwordSettings:
    """Feature hashing settings for an embedding table with ``2 ** bucket_bits`` rows."""

    bucket_bits: int = 18
    shortest: int = 2
    longest: int = 4

    def of(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's word and character n-gram embedding indices, including duplicates."""
        hashes, counts = hash_words(texts)
        hash_shift = np.uint64(64 - self.bucket_bits)
        for text, words in zip(
            texts, np.split(hashes, sizes_to_offsets(counts)[1:-1]), strict=True
        ):
            features = [words >> hash_shift, np.array([END_TOKEN], np.uint64)]
            features[0][1:][words[1:] == words[:-1]] = ECHO_TOKEN
            utf32_bytes = text.decode(errors="replace").encode("utf-32-le")
            code_points = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)
            ngram_hashes = code_points * GOLDEN_RATIO_64
            for length in range(1, self.longest + 1):
                if length >= self.shortest:
                    features.append(ngram_hashes >> hash_shift)
                if length < self.longest:
                    ngram_hashes = (
                        ngram_hashes[:-1] + code_points[length:]
                    ) * GOLDEN_RATIO_64
            yield np.concatenate(features).view(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: ``embeddings`` and an ``output`` layer with one column per class."""

    subwords: SubwordSettings
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the columns ``score`` (the probability of label 1) and ``predicted``.

        Each row is scored independently on its full ``text``, with null treated as empty.
        Existing columns with these names are overwritten. Empty input produces empty output.
        """
        subwords = self.subwords
        # Both layers are linear, so the logits of each embedding can be precomputed.
        logits = self.embeddings @ self.output
        margins = docs.sparkSession.sparkContext.broadcast(logits[:, 1] - logits[:, 0])

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            features = (
                ids
                for batch in batches
                for ids in subwords.of(to_utf8_bytes(batch["text"]))
            )
            doc_margins = np.array(
                [margins.value[ids].mean(dtype=float) for ids in features]
            )
            return pa.array(0.5 + 0.5 * np.tanh(doc_margins / 2))

        # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
        scored = docs.withColumn("score", probability.asNondeterministic()("text"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Args:
        max_examples: The maximum number of labelled documents to train on. They are sampled by a
            hash of their id and are not truncated.
        steps: The number of gradient steps, with one document per step.
    """

    subwords: SubwordSettings = SubwordSettings()
    dimensions: int = 8
    max_examples: int = 4000
    steps: int = 16_000
    learning_rate: float = 4.0
    seed: int = 0


def fit_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Train a classifier on the ``docs`` that have a ``label`` of 0 or 1, joined on ``doc_id``.

    Other labels and rows with a null id are ignored. With no training examples, every text scores
    0.5 and is therefore kept.
    """
    sample_key = F.xxhash64(F.lit(training.seed), "doc_id").alias("draw")
    valid_labels = labels.select("doc_id", "label").filter(F.col("label").isin(0, 1))
    matched = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = (
        matched.select("*", sample_key)
        .orderBy("draw", "label")
        .limit(training.max_examples)
    )
    texts = docs.select("doc_id", "text")
    examples = texts.join(broadcast_if_small(sampled, training.max_examples), "doc_id")
    deduplicated = examples.groupBy("draw", "label").agg(F.max("text").alias("text"))
    ordered = deduplicated.repartition(1).sortWithinPartitions("draw", "label")
    fitted = ordered.mapInArrow(
        partial(_train_partition, training), exchange.MESSAGE_SCHEMA
    ).toArrow()
    layers = exchange.unpack_arrays(fitted) if len(fitted) else _train_sgd(training, [])
    return QualityModel(training.subwords, *layers)


def _train_partition(
    training: TrainingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples = [
        (*_feature_weights(features), label)
        for batch in slice_batches(batches)
        for features, label in zip(
            training.subwords.of(to_utf8_bytes(batch["text"])),
            batch["label"].to_pylist(),
            strict=True,
        )
    ]
    yield from exchange.pack_arrays(0, *_train_sgd(training, examples)).to_batches()


def _train_sgd(
    training: TrainingSettings, examples: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the cross-entropy loss with SGD, using row-wise AdaGrad step sizes."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros(
        (1 << training.subwords.bucket_bits, training.dimensions), np.float32
    )
    output = rng.standard_normal((training.dimensions, NUM_CLASSES), np.float32)
    embedding_accum = np.full(len(embeddings), INITIAL_ACCUMULATOR_VALUE, np.float32)
    output_accum = 1.0

    for ids, weights, label in itertools.islice(
        itertools.cycle(examples), training.steps
    ):
        ids = ids.astype(np.int64)
        vectors = embeddings.take(ids, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output
        d_logits = np.exp(logits - logits.max())
        d_logits /= d_logits.sum()
        d_logits[int(label)] -= 1

        d_hidden = output @ d_logits
        d_output = np.outer(hidden, d_logits)
        embedding_accum[ids] = accum = embedding_accum[ids] + weights**2 * (
            d_hidden @ d_hidden
        )
        vectors -= np.outer(
            d_hidden, training.learning_rate * weights / np.sqrt(accum)
        ).T
        embeddings[ids] = vectors
        output_accum += float((d_output**2).sum())
        output -= training.learning_rate / output_accum**0.5 * d_output
    return embeddings, output


def _feature_weights(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's distinct embedding indices and their relative frequencies."""
    sorted_ids = np.sort(features.astype(np.int32))
    run_starts, counts = runs(sorted_ids)
    return sorted_ids[run_starts], (counts / len(features)).astype(np.float32)
