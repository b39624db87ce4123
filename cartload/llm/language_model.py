"""Score documents with a gated recurrent language model trained on the full training set.

The network's vocabulary holds the most frequent words. All other words map to a single rare symbol,
whose probability is split among them by their exact corpus counts. The model therefore has the same
support as the add-one smoothed unigram baseline: every training word, the end token, and a single
outcome for all unseen words.

Training runs for one epoch, split into phases of increasing size. In each phase, tasks train a copy
of the current network on their own shard, and the resulting parameters are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm import exchange
from cartload.llm.arrays import sizes_to_offsets, runs
from cartload.llm.documents import repartition_if_small, total_text_bytes
from cartload.llm.recurrent import END, Network
from cartload.llm.text import slice_batches, to_utf8_bytes, hash_words
from cartload.operators.skew import lookup_join
from cartload.session import MAX_TASKS
from cartload.workspace import MaterializedTable

# The hash reserved for the end token, and the symbol for words outside the network's vocabulary.
END_HASH = 0
RARE = END + 1

# Words with a relative frequency of at least 1 / BROADCAST_WORDS are broadcast, which caps the
# broadcast at this many words. Counts for the remaining words are looked up with a join.
BROADCAST_WORDS = 1 << 22
SLICE_BYTES = 16 << 20
# Fan-in of the tree aggregation that sums the trained replicas.
FAN_IN = 8

_ENCODED = (
    "doc_id long, held_out boolean, symbols binary, n_rare long, rare_logs double, "
    "common_logs double, unlisted array<long>"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for the network and its training schedule.

    Args:
        vocabulary: Number of most frequent words that get their own symbol; at most 65,000.
        window: Number of steps for truncated backpropagation through time.
        first_phase: Token count of the first phase. Each later phase is ``growth`` times as large.
        shard_tokens: Maximum tokens a task trains on per phase, in about ``updates`` steps.
    """

    vocabulary: int = 4096
    classes: int = 48
    width: int = 16
    window: int = 16
    learning_rate: float = 0.03
    first_phase: int = 500_000
    growth: int = 6
    shard_tokens: int = 3_000_000
    updates: int = 300
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast words (end token first, then by descending count) and training set totals."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: int
    tokens: int
    distinct: int

    def symbol_weights(self) -> np.ndarray:
        """Return the add-one smoothed count of each network symbol."""
        smoothed = self.counts[: self.symbols - 1] + 1
        return np.insert(
            smoothed, RARE, max(self.tokens + self.distinct + 1 - smoothed.sum(), 1)
        )


def score_documents(
    docs: DataFrame, held_out: Column, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score the ``text`` of every row.

    A document's tokens are its words, ASCII-lowercased and identified by 64-bit hashes, plus an end
    token. The result has each row's ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, and the log10 probability of its full text under the unigram
    baseline (``base_score``) and under the model (``score``).

    Null text is treated as empty, and a null ``held_out`` as true. Rows are not deduplicated. With
    no training rows, the network keeps its initial parameters. Other columns are ignored, and empty
    input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        "text",
    )
    texts = repartition_if_small(texts, total_text_bytes(texts))
    sc = docs.sparkSession.sparkContext
    partial_counts = texts.where(~F.col("held_out")).mapInArrow(
        _count_tokens, "word long, count long"
    )
    counts = MaterializedTable(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    ).rows
    vocabulary, unlisted = _build_vocabulary(counts, settings)

    encoded = texts.mapInArrow(
        partial(_encode_texts, sc.broadcast(vars(vocabulary))), _ENCODED
    )
    encoded = MaterializedTable(
        encoded.withColumn("row", F.monotonically_increasing_id())
    ).rows
    network = _train_network(encoded.where(~F.col("held_out")), vocabulary, settings)

    @F.arrow_udf("double")
    def log_probability(symbols: pa.Array) -> pa.Array:
        chunks = slice_batches(
            [pa.record_batch({"symbols": symbols})], "symbols", SLICE_BYTES
        )
        log_probs = [
            network.log_probabilities(*_concat_sequences(chunk["symbols"]))
            for chunk in chunks
        ]
        return pa.array(np.concatenate([[], *log_probs]) / math.log(10))

    n_tokens = (F.octet_length("symbols") / 2).cast("long")
    scored = encoded.withColumns(
        {"n_tokens": n_tokens, "network": log_probability("symbols")}
    )
    return _final_scores(
        scored.join(_look_up_rare_words(encoded, unlisted), "row", "left"), vocabulary
    )


def _hash_tokens(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of a batch of texts and the start offset of each text."""
    hashed_chunks = [
        hash_words(to_utf8_bytes(chunk["text"])) for chunk in slice_batches([rows])
    ]
    hashes, counts = map(np.concatenate, zip(*hashed_chunks, strict=True))
    return np.insert(
        hashes.view(np.int64), np.cumsum(counts), END_HASH
    ), sizes_to_offsets(counts + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=2 * SLICE_BYTES):
        tokens, _ = _hash_tokens(batch)
        tokens.sort()
        run_starts, counts = runs(tokens)
        yield pa.record_batch({"word": tokens[run_starts], "count": counts})


def _build_vocabulary(
    counts: DataFrame, settings: TrainingSettings
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary to broadcast and the counts of the remaining (unlisted) words."""
    n_tokens, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    is_broadcast = (F.col("count") >= n_tokens / BROADCAST_WORDS) | (
        F.col("word") == END_HASH
    )
    broadcast_words = counts.where(is_broadcast).toArrow()
    hashes = broadcast_words["word"].to_numpy()
    frequencies = broadcast_words["count"].to_numpy()
    if not n_tokens:
        hashes = np.array([END_HASH])
        frequencies = np.array([0])
    order = np.lexsort((hashes, -frequencies, hashes != END_HASH))
    n_symbols = min(len(hashes), settings.vocabulary) + 1
    vocabulary = Vocabulary(
        hashes[order], frequencies[order], n_symbols, n_tokens, n_distinct
    )
    return vocabulary, counts.where(~is_broadcast)


def _encode_texts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as 16-bit symbols and sum log10(count + 1) over its broadcast words."""
    vocabulary = Vocabulary(**shared.value)
    index = pd.Index(vocabulary.hashes)
    # The last entry of each lookup table is the fallback for words that were not broadcast.
    log_counts_by_rank = np.append(np.log10(vocabulary.counts + 1), 0)
    symbols_by_rank = np.full(len(log_counts_by_rank), RARE, np.uint16)
    symbols_by_rank[: vocabulary.symbols - 1] = np.delete(
        np.arange(vocabulary.symbols), RARE
    )

    for batch in slice_batches(batches):
        tokens, offsets = _hash_tokens(batch)
        ranks = index.get_indexer(tokens)
        symbols, log_counts = symbols_by_rank[ranks], log_counts_by_rank[ranks]
        is_rare, is_unlisted = symbols == RARE, log_counts == 0
        n_rare, n_unlisted, rare_log_sum, total_log_sum = (
            np.add.reduceat(values, offsets[:-1])
            for values in (is_rare, is_unlisted, log_counts * is_rare, log_counts)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "symbols": [
                    sequence.tobytes() for sequence in np.split(symbols, offsets[1:-1])
                ],
                "n_rare": n_rare,
                "rare_logs": rare_log_sum,
                "common_logs": total_log_sum - rare_log_sum,
                "unlisted": pa.ListArray.from_arrays(
                    sizes_to_offsets(n_unlisted), tokens[is_unlisted]
                ),
            }
        )


def _concat_sequences(
    symbols: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbol sequences and the length of each."""
    sequences = to_utf8_bytes(symbols)
    return np.frombuffer(b"".join(sequences), np.uint16), np.array(
        [len(seq) // 2 for seq in sequences]
    )


def _train_network(
    encoded: DataFrame, vocabulary: Vocabulary, settings: TrainingSettings
) -> Network:
    weights = vocabulary.symbol_weights()
    # Binning by equal sums of square-root frequency puts frequent symbols in small classes.
    sqrt_weights = np.sqrt(weights)
    classes = (
        settings.classes * (np.cumsum(sqrt_weights) - sqrt_weights) / sqrt_weights.sum()
    ).astype(int)
    network = Network(
        runs(classes, np.arange(len(sqrt_weights)) == RARE)[1], settings.width
    )
    network.initialise(weights, settings.seed)

    sample_key = F.xxhash64(F.lit(settings.seed), "doc_id", "symbols") / 2.0**64 + 0.5
    keyed = encoded.select(
        F.least(sample_key, F.lit(math.nextafter(1, 0))).alias("draw"), "symbols"
    )
    n_trained, phase_size = 0, settings.first_phase
    while n_trained < vocabulary.tokens:
        # Merge a small remainder into this phase so it does not outweigh all earlier training.
        n_remaining = vocabulary.tokens - n_trained
        phase_size = n_remaining if n_remaining < 2 * phase_size else phase_size
        n_shards = max(
            math.ceil(phase_size / settings.shard_tokens),
            settings.growth if n_trained else 1,
        )
        lower = n_trained / vocabulary.tokens
        upper = (n_trained + phase_size) / vocabulary.tokens
        phase_texts = keyed.where((F.col("draw") >= lower) & (F.col("draw") < upper))
        _train_and_average(network, phase_texts, n_shards, settings)
        n_trained = n_trained + phase_size
        phase_size = phase_size * settings.growth
    return network


def _train_and_average(
    network: Network, texts: DataFrame, n_shards: int, settings: TrainingSettings
) -> None:
    """Train one replica per shard of ``texts`` and set the network to their token-weighted mean."""
    sum_dtype = np.dtype([("tokens", "<f8"), ("sum", "<f8", network.parameters.shape)])

    def train_shard(shard: pa.Table) -> pa.Table:
        stream, _ = _concat_sequences(shard.sort_by("draw")["symbols"])
        replica = Network(network.class_sizes, network.width, network.parameters)
        batch_size = math.ceil(len(stream) / settings.window / settings.updates)
        replica.learn(stream, batch_size, settings.window, settings.learning_rate)
        result = np.array(
            [(len(stream), len(stream) * replica.parameters.astype(float))], sum_dtype
        )
        shard_id = exchange.get_target(shard)
        return exchange.pack_records(result, np.array([shard_id // FAN_IN]), shard_id)

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        partial_sums, _ = exchange.unpack_records(group.sort_by("sender"), sum_dtype)
        total = np.array(
            [(partial_sums["tokens"].sum(), partial_sums["sum"].sum(axis=0))], sum_dtype
        )
        group_id = exchange.get_target(group)
        return exchange.pack_records(total, np.array([group_id // FAN_IN]), group_id)

    sharded = texts.withColumn("target", F.pmod(F.xxhash64("draw"), F.lit(n_shards)))
    sums = exchange.apply_by_target(sharded, train_shard, min(n_shards, MAX_TASKS))
    while n_shards > 1:
        n_shards = math.ceil(n_shards / FAN_IN)
        sums = exchange.apply_by_target(
            sums, merge_partial_sums, min(n_shards, MAX_TASKS)
        )
    for total in exchange.unpack_records(sums.toArrow(), sum_dtype)[0]:
        network.parameters[:] = total["sum"] / total["tokens"]


def _look_up_rare_words(encoded: DataFrame, unlisted: DataFrame) -> DataFrame:
    """Per ``row``, count the non-broadcast words seen in training and sum their log10(count + 1)."""
    row_words = encoded.select("row", F.explode("unlisted").alias("word"))
    matched = lookup_join(row_words, unlisted, ["word"], lookup_rows=unlisted.count())
    log_sum = F.sum(F.log10(F.col("count") + 1))
    return matched.groupBy("row").agg(
        F.count("*").alias("n_found"), log_sum.alias("found_logs")
    )


def _final_scores(scored: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    rare_log_sum = F.col("rare_logs") + F.coalesce("found_logs", F.lit(0.0))
    n_unseen = F.size("unlisted") - F.coalesce("n_found", F.lit(0))
    log_total_weight = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    log_rare_weight = math.log10(vocabulary.symbol_weights()[RARE])
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - n_unseen).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (
            F.col("common_logs") + rare_log_sum - F.col("n_tokens") * log_total_weight
        ).alias("base_score"),
        (F.col("network") + rare_log_sum - F.col("n_rare") * log_rare_weight).alias(
            "score"
        ),
    )
