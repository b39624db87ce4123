"""NumPy helpers shared by the executor-side code of several operators."""

from collections.abc import Iterator

import numpy as np

# Odd multipliers with well-mixed bits: the golden ratio and a SplitMix64 constant.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on every input bit."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values. The inputs must already be hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of every run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def slices_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_weight`` each, without splitting a row."""
    starts, sizes = runs(sizes_to_offsets(weights)[:-1] // target_weight)
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        yield slice(start, start + size)


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by integer columns, most significant first.

    This is a radix sort with very wide digits. Each digit is packed into a 64-bit word with its
    row index, because NumPy's ``sort`` is many times faster than its ``argsort``.
    """
    row_indices = np.arange(len(columns[0]), dtype=np.uint64)
    row_bits = len(row_indices).bit_length()
    order = None
    for digit in _radix_digits(columns, 64 - row_bits) if len(row_indices) else ():
        packed = digit if order is None else digit[order]
        packed <<= np.uint64(row_bits)
        packed |= row_indices
        packed.sort()
        packed &= np.uint64((1 << row_bits) - 1)
        order = packed.view(np.int64) if order is None else order[packed.view(np.int64)]
    return row_indices.view(np.int64) if order is None else order


def _radix_digits(columns: tuple[np.ndarray, ...], width: int) -> Iterator[np.ndarray]:
    """Yield sort key digits, least significant first. Only their low ``width`` bits are valid."""
    digit, filled_bits = None, 0
    for column in reversed(columns):
        values = (column - column.min()).astype(np.uint64, copy=False)
        remaining_bits = int(values.max()).bit_length()
        while remaining_bits:
            consumed_bits = min(remaining_bits, width - filled_bits)
            shifted = values << np.uint64(filled_bits)
            digit = (
                np.bitwise_or(digit, shifted, out=shifted) if filled_bits else shifted
            )
            filled_bits = (filled_bits + consumed_bits) % width
            remaining_bits = remaining_bits - consumed_bits
            if remaining_bits:
                values >>= np.uint64(consumed_bits)
            if not filled_bits:
                yield digit
    if filled_bits:
        yield digit
