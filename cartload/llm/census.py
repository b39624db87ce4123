"""Find each document's keys that occur elsewhere in the corpus, without shuffling its text.

Each slice of documents pre-aggregates its keys and sends one request per distinct key to that
key's hash bucket, so even a hot key costs one record per slice. Buckets respond only for keys
that occur at least twice, and a second shuffle co-locates the responses with the slice's state.

Keys are truncated for the shuffle, so about one in four thousand collides with another. A key can
therefore be wrongly reported as shared, but there are no false negatives.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartload.llm import exchange
from cartload.llm.arrays import runs, radix_argsort
from cartload.llm.text import slice_batches
from cartload.session import shuffle_partitions

MIN_SLICE_BYTES = 1 << 18
MAX_SLICE_BYTES = 4 << 20
KEYS_PER_BUCKET = 1 << 20
# A prime larger than any partition's slice count, so that slice IDs are distributed evenly.
SLICES_PER_PARTITION = 65_537
HOLDER_BITS = 27
# Cap on a key's count within a slice, so that the count and holder ID fit in 32 bits.
MAX_LOCAL_COUNT = 31

_REQUEST_DTYPE = np.dtype([("key", "<u4"), ("count_and_holder", "<u4")])
_RESPONSE_DTYPE = np.dtype([("question", "<u8"), ("count", "<u4"), ("leader", "<i8")])


class SliceKeys(NamedTuple):
    """A slice's 64-bit key ``hashes`` and their ``holders``, small IDs of the containing items.

    The ``context`` is passed through and returned with the slice's shared keys.
    """

    hashes: np.ndarray
    holders: np.ndarray
    context: tuple[np.ndarray, ...]


class SharedKeys(NamedTuple):
    """One entry for each key of a slice that occurs more than once in the corpus.

    ``counts`` distinguish rare keys from common ones, and ``leaders`` identify a key's first
    holder in the corpus. Both are the same for every occurrence of the key.
    """

    holders: np.ndarray
    counts: np.ndarray
    leaders: np.ndarray


def map_shared_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], SliceKeys],
    build_result: Callable[..., pa.Table],
    schema: str,
    total_bytes: int,
    bytes_per_key: float,
) -> DataFrame:
    """Return the rows of ``build_result(shared_keys, *context)`` for each slice of ``texts``.

    The input's ``total_bytes`` and the expected ``bytes_per_key`` determine the number of buckets.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    num_buckets = num_partitions * max(
        1, math.ceil(total_bytes / bytes_per_key / KEYS_PER_BUCKET / num_partitions)
    )
    slice_bytes = min(
        max(total_bytes // num_partitions, MIN_SLICE_BYTES), MAX_SLICE_BYTES
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_slice_id = TaskContext.get().partitionId() * SLICES_PER_PARTITION
        for slice_id, batch in enumerate(
            slice_batches(batches, size=slice_bytes), first_slice_id
        ):
            yield from _build_count_requests(
                extract_keys(batch), num_buckets, home=num_buckets + slice_id
            ).to_batches()

    def handle_requests(messages: pa.Table) -> pa.Table:
        is_bucket = exchange.get_target(messages) < num_buckets
        return (
            _build_count_responses(messages)
            if is_bucket
            else messages.drop_columns("task")
        )

    def handle_responses(messages: pa.Table) -> pa.Table:
        duplicate_requests, duplicate_holders, *context = exchange.unpack_arrays(
            messages
        )
        return build_result(
            _decode_shared_keys(messages, duplicate_requests, duplicate_holders),
            *context,
        )

    # A retried task must produce the same slices, or responses would be routed to the wrong ones.
    sorted_texts = texts.sortWithinPartitions(*texts.drop("text").columns)
    responses = exchange.apply_by_target(
        sorted_texts.mapInArrow(emit_requests, exchange.MESSAGE_SCHEMA),
        handle_requests,
        num_partitions,
    )
    return exchange.apply_by_target(responses, handle_responses, num_partitions, schema)


def _build_count_requests(keys: SliceKeys, num_buckets: int, home: int) -> pa.Table:
    """Build one request per distinct key, plus a state message for the slice's address ``home``.

    The state holds the slice's context and the holders of each key's duplicate occurrences.
    """
    truncated_keys = keys.hashes.astype(np.uint32)
    targets = ((keys.hashes >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)
    order = radix_argsort(targets, truncated_keys)
    targets = targets[order]
    truncated_keys = truncated_keys[order]
    holders = keys.holders[order].astype(np.uint32)
    run_starts, counts = runs(targets, truncated_keys)

    requests = np.empty(len(run_starts), _REQUEST_DTYPE)
    requests["key"] = truncated_keys[run_starts]
    requests["count_and_holder"] = np.minimum(counts, MAX_LOCAL_COUNT) << HOLDER_BITS
    requests["count_and_holder"] |= holders[run_starts]
    duplicate_requests = np.repeat(requests.view(np.uint64), counts - 1)
    slice_state = exchange.pack_arrays(
        home, duplicate_requests, np.delete(holders, run_starts), *keys.context
    )
    return pa.concat_tables(
        [exchange.pack_records(requests, targets[run_starts], home), slice_state]
    )


def _build_count_responses(messages: pa.Table) -> pa.Table:
    requests, senders = exchange.unpack_records(messages, _REQUEST_DTYPE)
    order = radix_argsort(requests["key"])
    requests = requests.take(order)
    run_starts, sizes = runs(requests["key"])
    counts = np.add.reduceat(requests["count_and_holder"] >> HOLDER_BITS, run_starts)
    is_shared = np.repeat(counts > 1, sizes)
    requests = requests.view(np.uint64)[is_shared]
    senders = senders[order[is_shared]]
    counts, sizes = counts[counts > 1], sizes[counts > 1]

    holders = senders << HOLDER_BITS | _extract_holder_ids(requests)
    responses = np.empty(len(requests), _RESPONSE_DTYPE)
    responses["question"] = requests
    responses["count"] = np.repeat(counts, sizes)
    responses["leader"] = np.repeat(
        np.minimum.reduceat(holders, np.cumsum(sizes) - sizes), sizes
    )
    # Responses for the same holder are similar, so sorting by holder improves compression.
    order = radix_argsort(holders)
    return exchange.pack_records(
        responses.take(order), senders[order], exchange.get_target(messages)
    )


def _decode_shared_keys(
    messages: pa.Table, duplicate_requests: np.ndarray, duplicate_holders: np.ndarray
) -> SharedKeys:
    responses, _ = exchange.unpack_records(messages, _RESPONSE_DTYPE)
    responses = responses.take(np.argsort(responses["question"]))
    requests = responses["question"].copy()
    indices = np.concatenate(
        [np.arange(len(requests)), np.searchsorted(requests, duplicate_requests)]
    )
    holders = np.concatenate([_extract_holder_ids(requests), duplicate_holders])
    return SharedKeys(
        holders, responses["count"][indices], responses["leader"][indices]
    )


def _extract_holder_ids(requests: np.ndarray) -> np.ndarray:
    """Extract the holder IDs from requests packed as 64-bit integers."""
    return requests.view(_REQUEST_DTYPE)["count_and_holder"].astype(np.int64) % (
        1 << HOLDER_BITS
    )
