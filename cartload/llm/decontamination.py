"""Detect benchmark items in documents, including variants with different numbers, names or units.

Both sides are split into sliding word windows, in literal and templated form, and the windows are
joined on their hashes. A template slot holds a value of any number of words, such as "Mary Ann" or
"two hundred". A template match must also fill its slots consistently: where the item repeats a
value, the document must repeat one too. A fixed-size Bloom filter prunes nearly all corpus windows
before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.arrays import sizes_to_offsets, ranges, window_hashes
from cartload.llm.documents import select_versioned_docs, unpack_row, join_findings
from cartload.llm.templates import WORD, Tokens, tokenise
from cartload.llm.text import slice_batches, to_utf8_bytes
from cartload.operators.skew import broadcast_if_small, lookup_join
from cartload.workspace import MaterializedTable

VERBATIM = "verbatim"
REPARAMETERISED = "reparameterised"

# Bloom filter size in 64-bit words. Each hash selects one word, and one bit in it per shift.
BLOOM_FILTER_WORDS = 1 << 19
BLOOM_FILTER_SHIFTS = (40, 46, 52)
SLICE_BYTES = 1 << 18

_WINDOW_SCHEMA = "doc_id long, version long, place long, hash long, is_literal boolean, slots array<long>"


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching documents against benchmark items.

    Args:
        window: Number of consecutive words that must match. Shorter items must match in full.
        min_words: Items with fewer words could appear in a longer sentence by chance, so they
            must match verbatim and span whole sentences, lines or quotations. Single-word items,
            such as "Yes", do not count as contamination even then.
        min_consistency: Minimum ratio of distinct item slot values to distinct (item value,
            document value) pairs. At 1, each item value must map to a single document value.
    """

    window: int = 13
    min_words: int = 8
    min_consistency: float = 0.9

    def is_short(self, word_count: int | np.ndarray) -> bool | np.ndarray:
        """Return whether an item with this many literal words only matches as standalone text."""
        return word_count < min(self.min_words, self.window)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Flag rows as ``contaminated`` if ``text`` matches a benchmark item (``item_id``, ``text``).

    ``match`` is ``verbatim`` (ignoring case and punctuation) or ``reparameterised``. ``item_id``
    is the smallest matching item id and ``n_items`` is the number of matching items; a window
    shared by several items counts for each. Existing columns with these names are overwritten.

    Null and empty texts never match, on either side. Null ids are treated like any other id.
    Duplicate rows in ``docs`` each get a result, and duplicate items count once. Texts are never
    truncated. An empty benchmark matches nothing, and an empty input gives an empty result.
    """
    items = select_versioned_docs(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )
    with MaterializedTable(_build_benchmark_windows(items, matching)) as item_windows:
        shapes = [
            tuple(row)
            for row in item_windows.select("is_literal", "length").distinct().collect()
        ]
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_windows)
        )
        probe = partial(_probe_windows, matching, shapes, bloom)
        with MaterializedTable(
            select_versioned_docs(docs).mapInArrow(probe, _WINDOW_SCHEMA)
        ) as doc_windows:
            hits = lookup_join(
                doc_windows,
                item_windows,
                ["hash", "is_literal"],
                lookup_rows=item_windows.count(),
            )
            contaminated_docs = MaterializedTable(
                _find_contaminated_docs(hits, matching)
            ).rows
    joined = join_findings(
        docs, broadcast_if_small(contaminated_docs, contaminated_docs.count())
    )
    result_columns = {
        "contaminated": F.isnotnull("match"),
        "match": F.col("match"),
        "item_id": F.col("item_id"),
        "n_items": F.coalesce("n_items", F.lit(0)),
    }
    return unpack_row(joined, result_columns)


def _build_benchmark_windows(items: DataFrame, matching: MatchSettings) -> DataFrame:
    """Return each item's windows, deduplicated within the item by template and slot pattern.

    A window shared by several items is kept for each, because slot consistency is checked per item.
    """
    windows = items.mapInArrow(
        partial(_extract_item_windows, matching), f"{_WINDOW_SCHEMA}, length long"
    )
    slot_pattern = F.transform("slots", lambda value: F.array_position("slots", value))
    item_struct = F.struct(
        F.col("doc_id").alias("item_id"),
        F.col("place").alias("item_place"),
        F.col("slots").alias("item_slots"),
    )
    grouped = windows.groupBy("doc_id", "hash", "is_literal", "length", slot_pattern)
    return grouped.agg(F.min(item_struct).alias("item")).select(
        "hash", "is_literal", "length", "item.*"
    )


def _extract_item_windows(
    matching: MatchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, word_counts, tokens, is_literal in _tokenize_batches(batches):
        is_eligible = ~matching.is_short(word_counts) | is_literal & (word_counts > 1)
        token_counts = np.diff(tokens.offsets)
        token_values = tokens.template()
        slots_before = sizes_to_offsets(tokens.kinds != WORD)
        for length in range(1, matching.window + 1):
            item_mask = is_eligible & (
                np.minimum(token_counts, matching.window) == length
            )
            starts = ranges(
                tokens.offsets[:-1][item_mask], token_counts[item_mask] - length + 1
            )
            slot_counts = slots_before[starts + length] - slots_before[starts]
            # Skip templates that are mostly placeholders: they would match any table or headline.
            valid_starts = starts[
                is_literal | (slot_counts > 0) & (3 * slot_counts <= 2 * length)
            ]
            hashes = window_hashes(token_values, length)
            windows = _build_window_batch(
                batch, tokens, is_literal, hashes, valid_starts, length
            )
            yield windows.append_column(
                "length", pa.array(np.full(len(windows), length))
            )


def _probe_windows(
    matching: MatchSettings,
    shapes: list[tuple[bool, int]],
    bloom: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, _, tokens, is_literal in _tokenize_batches(batches):
        token_values = tokens.template()
        for length in (
            length
            for shape_is_literal, length in shapes
            if shape_is_literal == is_literal
        ):
            hashes = window_hashes(token_values, length)
            starts = _probe_bloom_filter(hashes, bloom.value)
            if is_literal and matching.is_short(length):
                is_boundary = np.append(tokens.opens, True)
                starts = starts[is_boundary[starts] & is_boundary[starts + length]]
            if len(starts):
                yield _build_window_batch(
                    batch, tokens, is_literal, hashes, starts, length
                )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Tokens, bool]]:
    """Yield each batch slice and its word counts twice: with literal, then templated tokens."""
    for batch in slice_batches(batches, size=SLICE_BYTES):
        tokens = tokenise(to_utf8_bytes(batch["text"]))
        word_counts = np.diff(tokens.offsets)
        yield batch, word_counts, tokens.literal(), True
        yield batch, word_counts, tokens.slotted(), False


def _build_window_batch(
    batch: pa.RecordBatch,
    tokens: Tokens,
    is_literal: bool,
    hashes: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Build a batch of the windows at ``starts``, dropping any that cross a document boundary."""
    row_indices = np.searchsorted(tokens.offsets, starts, side="right") - 1
    in_bounds = starts + length <= tokens.offsets[row_indices + 1]
    row_indices = row_indices[in_bounds]
    starts = starts[in_bounds]
    positions = starts[:, None] + np.arange(length)
    is_slot = tokens.kinds[positions] != WORD
    slot_hashes = tokens.hashes[positions[is_slot]].view(np.int64)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "version": batch["version"].take(row_indices),
            "place": starts - tokens.offsets[row_indices],
            "hash": hashes[starts].view(np.int64),
            "is_literal": np.full(len(starts), is_literal),
            "slots": pa.ListArray.from_arrays(
                sizes_to_offsets(is_slot.sum(axis=1)), slot_hashes
            ),
        }
    )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of benchmark hashes. A huge benchmark only makes it less selective."""
    one = F.lit(1).cast("long")
    bit_positions = [
        (F.shiftrightunsigned("hash", shift) % 64).cast("int")
        for shift in BLOOM_FILTER_SHIFTS
    ]
    bit_mask = F.explode(
        F.array(
            *[F.call_function("shiftleft", one, position) for position in bit_positions]
        )
    )
    bits = item_windows.select(
        F.pmod("hash", F.lit(BLOOM_FILTER_WORDS)).alias("word"), bit_mask.alias("bit")
    )
    nonzero_words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bloom = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    signed_hashes = hashes.view(np.int64)
    words = bloom[signed_hashes & (len(bloom) - 1)]
    indices = np.flatnonzero(words != 0)
    for shift in BLOOM_FILTER_SHIFTS:
        indices = indices[
            words[indices] >> (signed_hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices


def _find_contaminated_docs(hits: DataFrame, matching: MatchSettings) -> DataFrame:
    """Return contaminated documents, checking windows at the same offset from an item together."""
    offset = F.col("place") - F.col("item_place")
    slot_pairs = F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))
    passages = hits.groupBy("doc_id", "version", "item_id", offset).agg(
        F.max("is_literal").alias("is_literal"),
        F.array_distinct(slot_pairs).alias("fillings"),
    )
    num_item_values = F.size(F.array_distinct("fillings.item_slots"))
    is_consistent = num_item_values >= matching.min_consistency * F.size("fillings")
    matched_passages = passages.filter(F.col("is_literal") | is_consistent)
    return matched_passages.groupBy("doc_id", "version").agg(
        F.when(F.max("is_literal"), VERBATIM).otherwise(REPARAMETERISED).alias("match"),
        F.min("item_id").alias("item_id"),
        F.size(F.collect_set(F.struct("item_id"))).alias("n_items"),
    )
