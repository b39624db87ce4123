"""Distributed sample sort over blocks of records, with results routed back to the source blocks.

Sampled splitters partition the keys into balanced ranges. A key equal to a splitter gets its own
bucket, which is salted in proportion to the key's frequency in the sample to spread hot keys.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartload.llm import exchange
from cartload.llm.arrays import radix_argsort
from cartload.workspace import MaterializedTable

RECORDS_PER_BUCKET = 1 << 19
MIN_RECORDS_PER_BUCKET = 1 << 16
BUCKETS_PER_TASK = 12
# These two limits bound the size of the collected sample and the broadcast splitters.
MAX_BUCKETS = 1 << 17
SAMPLES_PER_BUCKET = 32
# Each bucket reserves this many ranks per expected record.
HEADROOM = 8


class SortRequests(NamedTuple):
    """The positions to sort within a block (``places``) and the key to compare with the splitters.

    ``fields`` returns the record fields for any subset of the positions. ``key`` names the sort
    fields, and ``leading`` holds the first sort field for every position.
    """

    places: np.ndarray
    leading: np.ndarray
    key: tuple[str, ...]
    fields: Callable[[np.ndarray], dict[str, np.ndarray]]


def narrowest_int_dtype(limit: int) -> np.dtype:
    """Return the smallest dtype that holds all non-negative integers below ``limit``."""
    return np.min_scalar_type(limit - 1)


def argsort_records(records: np.ndarray, key: tuple[str, ...]) -> np.ndarray:
    """Return the indices that sort ``records`` by the ``key`` fields."""
    return radix_argsort(*(records[name] for name in key))


@dataclass(frozen=True)
class RangeBuckets:
    """Range partition sizing for sorting about ``records`` records on ``cores`` cores."""

    records: int
    cores: int

    @property
    def count(self) -> int:
        """The number of key ranges."""
        min_buckets = min(self.cores, math.ceil(self.records / MIN_RECORDS_PER_BUCKET))
        return min(
            max(math.ceil(self.records / RECORDS_PER_BUCKET), min_buckets, 1),
            MAX_BUCKETS,
        )

    @property
    def capacity(self) -> int:
        """The number of ranks reserved for each range."""
        return HEADROOM * (self.records // self.count + SAMPLES_PER_BUCKET)

    @property
    def limit(self) -> int:
        """The exclusive upper bound on all ranks."""
        return self.count * self.capacity


def sort_and_reply(
    blocks: DataFrame,
    build_requests: Callable[..., list[SortRequests]],
    record_dtype: np.dtype,
    reply_fn: Callable[[np.ndarray, np.ndarray, int, int], np.ndarray],
    buckets: RangeBuckets,
    scratch_bytes: int,
) -> MaterializedTable:
    """Range-partition the records and return a reply for each, addressed to its source block.

    Args:
        blocks: One message per block. ``build_requests`` is called with the message's arrays, and
            the splitters are sampled from the first request it returns.
        record_dtype: The structured dtype of the records, which includes a ``place`` field.
        reply_fn: Returns a value for each record in a bucket. It also receives the records' source
            blocks and the bucket's first and last reserved rank; ranks increase with the keys.
        scratch_bytes: The maximum bytes to shuffle at once. Larger inputs are processed in
            multiple passes, each covering a subset of the ranges.
    """
    spark = blocks.sparkSession
    num_buckets = buckets.count
    capacity = buckets.capacity
    reply_dtype = _reply_dtype(buckets)
    splitters = spark.sparkContext.broadcast(
        _sample_splitters(blocks, build_requests, record_dtype, buckets)
    )

    def process_bucket(messages: pa.Table) -> pa.Table:
        records, senders = exchange.unpack_records(messages, record_dtype)
        salt, bucket = divmod(exchange.get_target(messages), num_buckets)
        # The last rank of a range is reserved for keys equal to its upper splitter.
        last_rank = (bucket + 1) * capacity - 1
        rank_bounds = (
            (last_rank, last_rank) if salt else (bucket * capacity, last_rank - 1)
        )
        if not salt and len(records) >= capacity:
            raise RuntimeError(
                "a range of the sort holds far more records than its sample showed"
            )
        replies = np.empty(len(records), reply_dtype)
        replies["place"], replies["value"] = records["place"], reply_fn(
            records, senders, *rank_bounds
        )
        return exchange.pack_records(replies, senders, bucket)

    def build_pass(ranges: range) -> DataFrame:
        def route_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, arrays in _read_messages(batches):
                for request in build_requests(*arrays):
                    routed = _partition_records(
                        request,
                        record_dtype,
                        splitters.value,
                        ranges,
                        num_buckets,
                        block,
                    )
                    yield from exchange.pack_records(*routed, block).to_batches()

        num_tasks = max(
            min(len(ranges), 2 * buckets.cores), len(ranges) // BUCKETS_PER_TASK
        )
        return exchange.apply_by_target(
            blocks.mapInArrow(route_records, exchange.MESSAGE_SCHEMA),
            process_bucket,
            num_tasks,
        )

    num_passes = min(
        max(math.ceil(buckets.records * record_dtype.itemsize / scratch_bytes), 1),
        num_buckets,
    )
    pass_offsets = [num_buckets * i // num_passes for i in range(num_passes + 1)]
    pass_dfs = [build_pass(range(*bounds)) for bounds in pairwise(pass_offsets)]
    return MaterializedTable(pass_dfs[0], pass_dfs[1:])


def decode_replies(
    messages: pa.Table, buckets: RangeBuckets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values from the replies sent to a block."""
    replies, _ = exchange.unpack_records(messages, _reply_dtype(buckets))
    return replies["place"], replies["value"]


def _reply_dtype(buckets: RangeBuckets) -> np.dtype:
    return np.dtype([("place", "<u4"), ("value", narrowest_int_dtype(buckets.limit))])


def _read_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    for batch in batches:
        for i in range(len(batch)):
            yield exchange.get_target(batch[i:]), exchange.unpack_arrays(batch[i:])


def _build_records(
    wanted: SortRequests, places: np.ndarray, record_dtype: np.dtype
) -> np.ndarray:
    records = np.empty(len(places), record_dtype)
    for name, values in {"place": places, **wanted.fields(places)}.items():
        records[name] = values
    return records


def _sample_splitters(
    blocks: DataFrame,
    build_requests: Callable[..., list[SortRequests]],
    record_dtype: np.dtype,
    buckets: RangeBuckets,
) -> np.ndarray:
    """Pick evenly spaced records from a sorted sample as the boundaries between ranges."""
    if buckets.count == 1:
        return np.empty(0, record_dtype)
    fraction = SAMPLES_PER_BUCKET * buckets.count / buckets.records

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, arrays in _read_messages(batches):
            first, *others = build_requests(*arrays)
            if len(first.places):
                rng = np.random.default_rng(block)
                sample_size = rng.poisson(
                    fraction * sum(len(request.places) for request in (first, *others))
                )
                block_sample = _build_records(
                    first, rng.choice(first.places, sample_size), record_dtype
                )
                yield from exchange.pack_records(
                    block_sample, np.zeros(sample_size, int), block
                ).to_batches()

    sample, _ = exchange.unpack_records(
        blocks.mapInArrow(sample_records, exchange.MESSAGE_SCHEMA).toArrow(),
        record_dtype,
    )
    sample = sample.take(argsort_records(sample, record_dtype.names[1:]))
    splitter_idx = len(sample) * np.arange(1, buckets.count) // buckets.count
    return sample.take(splitter_idx) if len(sample) else sample


def _partition_records(
    wanted: SortRequests,
    record_dtype: np.dtype,
    splitters: np.ndarray,
    ranges: range,
    count: int,
    block: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records within ``ranges`` and their shuffle targets, ``salt * count + range``."""
    splitters = splitters.take(argsort_records(splitters, wanted.key))
    bounds = splitters[wanted.key[0]]
    positions = wanted.places
    if len(ranges) < count and len(bounds):
        lower_bound = bounds[ranges.start - 1] if ranges.start else 0
        upper_bound = (
            bounds[ranges.stop - 1]
            if ranges.stop < count
            else np.iinfo(bounds.dtype).max
        )
        positions = positions[
            (wanted.leading >= lower_bound) & (wanted.leading <= upper_bound)
        ]
    records = _build_records(wanted, positions, record_dtype)

    bucket_ids, num_equal = _count_splitters(records, splitters, wanted.key)
    hot_key_idx = np.flatnonzero(num_equal)
    targets = bucket_ids.copy()
    targets[hot_key_idx] += count * (1 + block % num_equal[hot_key_idx])
    in_range_idx = np.flatnonzero(
        (bucket_ids >= ranges.start) & (bucket_ids < ranges.stop)
    )
    return records.take(in_range_idx), targets[in_range_idx]


def _count_splitters(
    records: np.ndarray, splitters: np.ndarray, key: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """For each record, count the splitters less than its key and those equal to it."""
    prefixes = _key_prefix(records, key)
    splitter_prefixes = _key_prefix(splitters, key)
    num_less = np.searchsorted(splitter_prefixes, prefixes)
    num_equal = np.zeros(len(records), np.int64)
    if len(splitter_prefixes):
        tie_idx = np.flatnonzero(
            splitter_prefixes.take(num_less, mode="clip") == prefixes
        )
        tied_keys = _key_as_bytes(records.take(tie_idx), key)
        splitter_keys = _key_as_bytes(splitters, key)
        num_less[tie_idx] = np.searchsorted(splitter_keys, tied_keys)
        num_equal[tie_idx] = (
            np.searchsorted(splitter_keys, tied_keys, side="right") - num_less[tie_idx]
        )
    return num_less, num_equal


def _key_prefix(records: np.ndarray, key: tuple[str, ...]) -> np.ndarray:
    """Pack as many leading key fields as fit into 64 bits, which resolves most comparisons."""
    prefix = np.zeros(len(records), np.uint64)
    free_bits = 64
    for name in key:
        bits = 8 * records.dtype[name].itemsize
        if (free_bits := free_bits - bits) < 0:
            break
        prefix <<= np.uint64(bits)
        prefix |= records[name]
    return prefix


def _key_as_bytes(records: np.ndarray, key: tuple[str, ...]) -> np.ndarray:
    """Encode each record's full key as an order-preserving byte string."""
    big_endian = np.dtype(
        [(name, records.dtype[name].newbyteorder(">")) for name in key]
    )
    return records[list(key)].astype(big_endian).view(f"S{big_endian.itemsize}")
