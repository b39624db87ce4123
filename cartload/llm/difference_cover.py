"""Distributed suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen et al., 2006).

The text is partitioned into blocks, and each step is one global sort across all blocks:

1. Sort the triples at the sampled positions (those not divisible by 3) and assign each a
   lexicographic name.
2. The names form a reduced text two thirds as long. Recursively sort its suffixes to rank the
   sampled suffixes.
3. Merge in the remaining suffixes. Any two positions reach sampled positions after a common shift
   of at most two, so two symbols and a rank are enough for every comparison.

Suffixes only need to be sorted up to a given depth. Each level divides the depth by three, so the
recursion ends after a few levels regardless of repeat length.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartload.llm import exchange
from cartload.llm.arrays import radix_argsort, run_start_mask
from cartload.llm.sample_sort import (
    RangeBuckets,
    SortRequests,
    narrowest_int_dtype,
    decode_replies,
    sort_and_reply,
    argsort_records,
)
from cartload.llm.text import prefix_hashes
from cartload.workspace import MaterializedTable

# Marks assigned by comparing adjacent suffixes in the suffix array. A run of equal prefixes may
# span a bucket boundary, so its first suffix within a bucket may still turn out to be a repeat.
FIRST, REPEAT, FIRST_AT_EDGE = 0, 1, 2

# Up to this depth, suffixes are sorted directly by their symbols, without recursion.
DIRECT_DEPTH = 12
PADDING = DIRECT_DEPTH
BLOCKS_PER_TASK = 8
# A block has fewer than 2**POSITION_BITS positions.
POSITION_BITS = 24

# A suffix record holds its first two symbols and the ranks of the two sampled suffixes among its
# first three positions. These sort keys compare suffixes whose positions have the given remainders.
_KEY_0_AND_1 = ("first", "next_rank")
_KEY_0_AND_2 = ("first", "second", "other_rank")


def encode_block(
    block_id: int, symbols: np.ndarray, suffix_mask: np.ndarray, *extras: np.ndarray
) -> pa.Table:
    """Encode a text block, a mask selecting the suffixes to sort, and caller-defined ``extras``."""
    return exchange.pack_arrays(block_id, symbols, np.packbits(suffix_mask), *extras)


def _decode_block(symbols: np.ndarray, flags: np.ndarray, *extras: np.ndarray):
    return symbols, np.unpackbits(flags, count=len(symbols)).view(bool)


@dataclass(frozen=True)
class RecursionLevel:
    """The text and sort parameters for one level of the recursion.

    Args:
        blocks: One ``encode_block`` message per block. ``decode`` converts its arrays into this
            level's symbols and the mask of selected suffixes.
        alphabet: Exclusive upper bound on symbol values.
        length: Total number of symbols across all blocks.
        wanted: Total number of selected suffixes, which form ``stretches`` contiguous runs.
        depth: Number of leading symbols by which suffixes must be sorted.
    """

    blocks: DataFrame
    block_count: int
    alphabet: int
    length: int
    wanted: int
    stretches: int
    depth: int
    scratch_bytes: int
    decode: Callable[..., tuple[np.ndarray, np.ndarray]] = _decode_block

    def buckets(self, records: int) -> RangeBuckets:
        """Return range buckets for sorting the given number of records."""
        return RangeBuckets(
            records, self.blocks.sparkSession.sparkContext.defaultParallelism
        )


def mark_repeats(
    level: RecursionLevel, finalize_block: Callable[..., pa.Table], schema: str
) -> MaterializedTable:
    """Mark the selected suffixes of a byte text whose first ``depth`` bytes also occur earlier.

    Occurrences are ordered by block, then by position within the block. The result contains the
    rows returned by ``finalize_block(positions, marks, *block_arrays)`` for each block.
    """
    buckets = level.buckets(level.wanted)

    def process_block(messages: pa.Table) -> pa.Table:
        return finalize_block(
            *decode_replies(messages, buckets), *exchange.unpack_arrays(messages)
        )

    with _sort_suffixes(
        level, _mark_adjacent_repeats, buckets, prefix=level.depth
    ) as marks:
        return _map_blocks_with_replies(level, marks, process_block, schema)


def rank_suffixes(level: RecursionLevel, buckets: RangeBuckets) -> MaterializedTable:
    """Return reply messages with a globally comparable rank for each selected suffix."""
    if level.depth <= DIRECT_DEPTH:
        return _name_tuples(level, level.depth, np.flatnonzero, buckets)
    return _sort_suffixes(level, _assign_ranks, buckets)


def _sort_suffixes(
    level: RecursionLevel, reply_fn: Callable, buckets: RangeBuckets, prefix: int = 0
) -> MaterializedTable:
    """Sort the selected suffixes using the sample ranks, and compute replies with ``reply_fn``."""
    ranked_blocks, rank_dtype = _with_sample_ranks(level)
    symbol_dtype = narrowest_int_dtype(level.alphabet)
    fields = [
        ("first", symbol_dtype),
        ("next_rank", rank_dtype),
        ("second", symbol_dtype),
        ("other_rank", rank_dtype),
    ]
    record_dtype = np.dtype(
        [("place", "<u4"), *fields, *[("prefix", "<u8")] * bool(prefix)]
    )
    with ranked_blocks as blocks:
        build_requests = partial(_suffix_requests, level.decode, prefix)
        return sort_and_reply(
            blocks, build_requests, record_dtype, reply_fn, buckets, level.scratch_bytes
        )


def _with_sample_ranks(level: RecursionLevel) -> tuple[MaterializedTable, np.dtype]:
    """Return the blocks with sample ranks prepended to their arrays, and the rank dtype."""
    reduced_level, names_table = _name_sample(level)
    buckets = reduced_level.buckets(reduced_level.wanted)

    def prepend_ranks(messages: pa.Table) -> pa.Table:
        positions, ranks = decode_replies(messages, buckets)
        ranks_by_position = ranks[radix_argsort(positions)]
        return exchange.pack_arrays(
            exchange.get_target(messages),
            ranks_by_position,
            *exchange.unpack_arrays(messages),
        )

    with rank_suffixes(reduced_level, buckets) as ranks:
        if names_table:
            names_table.discard()
        return _map_blocks_with_replies(
            level, ranks, prepend_ranks
        ), narrowest_int_dtype(buckets.limit)


def _name_sample(
    level: RecursionLevel,
) -> tuple[RecursionLevel, MaterializedTable | None]:
    """Return the reduced text of sampled triple names, and its backing table if it needs one."""
    decode = level.decode
    alphabet_size = level.alphabet
    reduced_length = math.ceil(2 * level.length / 3)
    reduced_level = replace(
        level,
        length=reduced_length,
        wanted=min(
            reduced_length, math.ceil(2 * (level.wanted + 2 * level.stretches) / 3)
        ),
        stretches=2 * level.stretches,
        depth=math.ceil(level.depth / 3),
    )
    if alphabet_size**3 <= 1 << 32:
        # Each triple fits in 32 bits as an order-preserving three-digit number, so skip the sort.
        def decode_packed_triples(*note: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            symbols, suffix_mask = decode(*note)
            padded = np.pad(symbols, (0, 2)).astype(np.uint32)
            triples = (
                padded[:-2] * alphabet_size + padded[1:-1]
            ) * alphabet_size + padded[2:]
            return _sampled_values(triples), _required_sample_mask(suffix_mask)

        return (
            replace(
                reduced_level, decode=decode_packed_triples, alphabet=alphabet_size**3
            ),
            None,
        )

    buckets = level.buckets(reduced_length)

    def build_reduced_block(messages: pa.Table) -> pa.Table:
        _, suffix_mask = decode(*exchange.unpack_arrays(messages))
        positions, values = decode_replies(messages, buckets)
        names = np.zeros(len(suffix_mask), values.dtype)
        names[positions] = values
        return encode_block(
            exchange.get_target(messages),
            _sampled_values(names),
            _required_sample_mask(suffix_mask),
        )

    with _name_tuples(level, 3, _sampled_positions, buckets) as replies:
        names_table = _map_blocks_with_replies(level, replies, build_reduced_block)
    materialized_level = replace(
        reduced_level,
        blocks=names_table.rows,
        decode=_decode_block,
        alphabet=buckets.limit,
    )
    return materialized_level, names_table


def _name_tuples(
    level: RecursionLevel, width: int, select_positions: Callable, buckets: RangeBuckets
) -> MaterializedTable:
    """Sort the ``width``-symbol tuples at selected positions and reply with lexicographic names."""
    decode = level.decode
    sort_key = tuple(f"symbol_{shift}" for shift in range(width))
    record_dtype = np.dtype(
        [
            ("place", "<u4"),
            *[(field, narrowest_int_dtype(level.alphabet)) for field in sort_key],
        ]
    )

    def build_requests(*note: np.ndarray) -> list[SortRequests]:
        symbols, suffix_mask = decode(*note)
        padded = np.pad(symbols, (0, PADDING))
        positions = select_positions(suffix_mask)

        def get_fields(indices: np.ndarray) -> dict[str, np.ndarray]:
            return {
                field: padded[shift:][indices] for shift, field in enumerate(sort_key)
            }

        return [SortRequests(positions, symbols[positions], sort_key, get_fields)]

    def assign_names(
        records: np.ndarray, blocks: np.ndarray, first: int, last: int
    ) -> np.ndarray:
        order = argsort_records(records, sort_key)
        sorted_records = records.take(order)
        names = np.empty(len(records), np.int64)
        names[order] = (
            first
            - 1
            + np.cumsum(run_start_mask(*(sorted_records[field] for field in sort_key)))
        )
        return names

    return sort_and_reply(
        level.blocks,
        build_requests,
        record_dtype,
        assign_names,
        buckets,
        level.scratch_bytes,
    )


def _map_blocks_with_replies(
    level: RecursionLevel,
    replies: DataFrame,
    handler: Callable,
    schema: str = exchange.MESSAGE_SCHEMA,
) -> MaterializedTable:
    """Apply ``handler`` to each block's array message together with the replies to that block."""
    num_cores = replies.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(level.block_count, 2 * num_cores), level.block_count // BLOCKS_PER_TASK, 1
    )
    return MaterializedTable(
        exchange.apply_by_target(
            level.blocks.unionByName(replies), handler, num_partitions, schema
        )
    )


def _sampled_values(values: np.ndarray) -> np.ndarray:
    """Return the values at 1, 4, 7, ... then 2, 5, 8, ..., keeping consecutive triples adjacent."""
    return np.concatenate([values[1::3], values[2::3]])


def _sampled_positions(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.arange(1, len(values), 3), np.arange(2, len(values), 3)])


def _required_sample_mask(suffix_mask: np.ndarray) -> np.ndarray:
    """Flag the sampled suffixes that need a rank: those 0 to 2 positions after a selected one."""
    shifted = np.pad(suffix_mask, (2, 0))
    return _sampled_values(suffix_mask | shifted[1:-1] | shifted[:-2])


def _suffix_requests(
    decode: Callable, prefix: int, sample_ranks: np.ndarray, *note: np.ndarray
) -> list[SortRequests]:
    """Build sort requests for the selected suffixes, grouped by position modulo 3.

    Unsampled suffixes come first because they can be compared with all others.
    """
    symbols, suffix_mask = decode(*note)
    padded = np.pad(symbols, (0, PADDING))
    ranks = np.zeros(len(padded), sample_ranks.dtype)
    ranks[_sampled_positions(suffix_mask)[_required_sample_mask(suffix_mask)]] = (
        sample_ranks
    )
    prefix_columns = (
        {"prefix": prefix_hashes(symbols.tobytes(), prefix)} if prefix else {}
    )

    def build_requests(
        remainder: int, next_shift: int, other_shift: int
    ) -> SortRequests:
        columns = {
            "first": padded,
            "second": padded[1:],
            "next_rank": ranks[next_shift:],
            "other_rank": ranks[other_shift:],
            **prefix_columns,
        }
        positions = 3 * np.flatnonzero(suffix_mask[remainder::3]) + remainder
        sort_key = _KEY_0_AND_2 if remainder == 2 else _KEY_0_AND_1
        return SortRequests(
            positions,
            padded[positions],
            sort_key,
            lambda indices: {field: columns[field][indices] for field in columns},
        )

    # A sampled suffix stores its own rank in the field that its sort key does not use.
    return [build_requests(0, 1, 2), build_requests(1, 1, 0), build_requests(2, 0, 2)]


def _merged_order(records: np.ndarray) -> np.ndarray:
    """Argsort a bucket by sorting its sampled suffixes by rank and merging in the rest."""
    remainders = records["place"] % 3
    sampled = np.flatnonzero(remainders)
    own_ranks = np.where(remainders == 1, records["other_rank"], records["next_rank"])
    sampled = sampled[radix_argsort(own_ranks[sampled])]

    def merge_with(
        remainder: int, sort_key: tuple[str, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted unsampled suffixes, and how many with ``remainder`` precede each."""
        merged = np.flatnonzero(remainders != 3 - remainder)
        merged = merged[radix_argsort(*(records[field][merged] for field in sort_key))]
        unsampled_indices = np.flatnonzero(remainders[merged] == 0)
        return merged[unsampled_indices], unsampled_indices - np.arange(
            len(unsampled_indices)
        )

    unsampled, mod1_before = merge_with(1, _KEY_0_AND_1)
    _, mod2_before = merge_with(2, _KEY_0_AND_2)
    is_sampled = np.ones(len(records), bool)
    is_sampled[np.arange(len(unsampled)) + mod1_before + mod2_before] = False
    order = np.empty(len(records), np.int64)
    order[np.flatnonzero(is_sampled)], order[np.flatnonzero(~is_sampled)] = (
        sampled,
        unsampled,
    )
    return order


def _assign_ranks(
    records: np.ndarray, blocks: np.ndarray, first: int, last: int
) -> np.ndarray:
    ranks = np.empty(len(records), np.int64)
    ranks[_merged_order(records)] = np.minimum(first + np.arange(len(records)), last)
    return ranks


def _mark_adjacent_repeats(
    records: np.ndarray, blocks: np.ndarray, first: int, last: int
) -> np.ndarray:
    """Mark all but the earliest suffix in each run of equal prefixes as repeats."""
    order = _merged_order(records)
    positions = (blocks << POSITION_BITS | records["place"])[order]
    is_run_start = run_start_mask(records["prefix"][order])
    min_positions = np.minimum.reduceat(positions, np.flatnonzero(is_run_start))
    first_occurrences = order[positions == min_positions[np.cumsum(is_run_start) - 1]]
    marks = np.full(len(records), REPEAT)
    marks[first_occurrences] = FIRST
    marks[first_occurrences[[0, -1]]] = FIRST_AT_EDGE
    return marks
