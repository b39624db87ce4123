"""Vectorised text operations on flat NumPy arrays, for processing thousands of documents at once."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartload.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    slices_by_weight,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

SLICE_BYTES = 1 << 20
# Sized so that the hashes of this many bytes of text fit in a CPU core's cache.
CACHED_BYTES = 1 << 15
ROW_OVERHEAD_BYTES = 64
# Words up to this length are hashed in vectorised 8-byte steps; longer words are hashed individually.
SHORT_WORD_BYTES = 64

_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordHashes(NamedTuple):
    """The 64-bit word ``hashes`` of a batch of texts, with the word ``counts`` per text."""

    hashes: np.ndarray
    counts: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes in ``column``, to bound task memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slices_by_weight(lengths + ROW_OVERHEAD_BYTES, size):
            yield batch[row_slice]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset of ``data``, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def token_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span."""
    windows = sliding_uint64(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = lengths[pending_idx] - offset
        chunk = (
            windows[starts[pending_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending_idx] = mix64(hashes[pending_idx] ^ chunk)
        pending_idx = pending_idx[remaining > 8]
    for i in pending_idx:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def hash_words(texts: list[bytes]) -> WordHashes:
    """Lower-case ASCII letters, split the texts on ASCII whitespace and hash each word."""
    data = b" ".join(texts).lower()
    starts, lengths = token_spans(np.frombuffer(data.translate(_IS_WORD_BYTE), bool))
    text_offsets = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
    return WordHashes(
        span_hashes(data, starts, lengths),
        np.diff(np.searchsorted(starts, text_offsets)),
    )


def prefix_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the ``length``-byte window at every offset of ``data``, zero-padded at the end."""
    hashes = np.empty(len(data), np.uint64)
    for start in range(0, len(data), CACHED_BYTES):
        chunk_hashes = _prefix_hashes(
            data[start : start + CACHED_BYTES + length], length
        )
        hashes[start : start + CACHED_BYTES] = chunk_hashes[:CACHED_BYTES]
    return hashes


def _prefix_hashes(data: bytes, length: int) -> np.ndarray:
    covered = min(length, 8)
    hashes = mix64(sliding_uint64(data + bytes(length)) & _LOW_BYTE_MASKS[covered])
    while covered < length:
        shift = min(covered, length - covered)
        mixed = hashes[:-shift] * GOLDEN_RATIO_64
        mixed ^= mixed >> np.uint64(32)
        hashes = np.add(mixed, hashes[shift:], out=mixed)
        covered = covered + shift
    return hashes[: len(data)]
