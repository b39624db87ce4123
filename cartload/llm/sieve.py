"""Filter out text that cannot contain a duplicate substring of a given length.

Each window of that length is represented by its minimiser, the smallest hash among its n-grams.
Identical windows have the same minimiser, so a window is unique if its minimiser occurs only once
in the corpus, in a run spanning at most one window length. The filter has no false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.arrays import sizes_to_offsets, ranges, runs, mix64, run_start_mask
from cartload.llm.census import SliceKeys, SharedKeys, map_shared_keys
from cartload.llm.text import CACHED_BYTES, prefix_hashes, slice_batches, to_utf8_bytes
from cartload.workspace import MaterializedTable

# A chunk holds the ``text`` that begins at byte offset ``start`` of a document.
CHUNK_KEY = ["doc_id", "version", "start"]

# A minimiser starts a new chunk if it is the smallest within this many runs on either side.
BOUNDARY_RADIUS = 4
# Periodic text is processed in spans of this many windows rather than one period at a time.
PERIODIC_WINDOWS = 128
MAX_CHUNK_WINDOWS = 1 << 16


def find_candidate_chunks(
    chunks: DataFrame, total_bytes: int, length: int, gram: int, cut: bool = False
) -> MaterializedTable:
    """Return the sub-chunks that cover every potentially duplicated window of ``length`` bytes.

    Each window belongs to at most one sub-chunk, so sub-chunks overlap by less than one window.

    Args:
        total_bytes: The combined size of all chunks.
        gram: The n-gram length of the minimisers. Longer n-grams filter out more text but produce
            more minimisers.
        cut: Whether to apply content-defined chunking to long sub-chunks, so that duplicate
            passages produce identical sub-chunks.
    """
    key_fn = partial(_minimiser_keys, length, gram, cut)
    schema = (
        "doc_id long, version long, start long, firsts array<int>, windows array<int>"
    )
    ranges_df = map_shared_keys(
        chunks,
        key_fn,
        _shared_window_ranges,
        schema,
        total_bytes,
        (length - gram + 2) / 2,
    )
    with MaterializedTable(ranges_df) as shared_ranges:
        candidates = chunks.join(shared_ranges.hint("shuffle_hash"), CHUNK_KEY).select(
            *CHUNK_KEY, "text", F.inline(F.arrays_zip("firsts", "windows"))
        )
        start = (F.col("start") + F.col("firsts")).alias("start")
        text = F.substr("text", F.col("firsts") + 1, F.col("windows") + (length - 1))
        return MaterializedTable(
            candidates.select("doc_id", "version", start, text.alias("text"))
        )


def _minimiser_keys(
    length: int, gram: int, cut: bool, rows: pa.RecordBatch
) -> SliceKeys:
    """Build one key for each run of consecutive windows with the same minimiser."""
    batch_runs = [
        _minimiser_runs(to_utf8_bytes(batch["text"]), length, gram)
        for batch in slice_batches([rows], size=CACHED_BYTES)
    ]
    hashes, run_lengths, window_counts = map(
        np.concatenate, zip(*batch_runs, strict=True)
    )
    hashes = mix64(hashes)
    context = (
        *(rows[name].to_numpy() for name in CHUNK_KEY),
        window_counts,
        run_lengths.astype(np.min_scalar_type(length + PERIODIC_WINDOWS)),
        np.packbits(_chunk_boundaries(hashes, run_lengths) & cut),
    )
    return SliceKeys(hashes, np.arange(len(hashes)), context)


def _minimiser_runs(
    texts: list[bytes], length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the minimiser and window count of each run, and the window count of each text."""
    sizes = np.array([len(text) for text in texts])
    window_counts = np.maximum(sizes - length + 1, 0)
    grams_per_window = length - gram + 1
    gram_hashes = prefix_hashes(b"".join([*texts, bytes(grams_per_window)]), gram)
    minimisers = _sliding_minimum(gram_hashes, grams_per_window)

    # A new run also starts when the same minimiser enters the window again, as in periodic text.
    is_run_start = run_start_mask(minimisers) | (
        gram_hashes[grams_per_window - 1 :] == minimisers
    )
    text_starts = sizes_to_offsets(sizes)[:-1]
    is_run_start[text_starts] = is_run_start[text_starts + window_counts] = True
    run_starts = np.flatnonzero(is_run_start)
    # Two such runs per span of text are enough to mark the minimiser as shared.
    segment_ids = np.searchsorted(
        np.column_stack([text_starts, text_starts + window_counts]).ravel(),
        run_starts,
        "right",
    )
    is_first = run_start_mask(
        minimisers[run_starts], segment_ids, run_starts // PERIODIC_WINDOWS
    )
    run_starts = run_starts[is_first | np.roll(is_first, 1)]
    is_window = np.ones(len(minimisers), bool)
    is_window[ranges(text_starts + window_counts, sizes - window_counts)] = is_window[
        -1
    ] = False
    is_valid = is_window[run_starts]
    return (
        minimisers[run_starts[is_valid]],
        np.diff(run_starts, append=len(minimisers))[is_valid],
        window_counts,
    )


def _chunk_boundaries(hashes: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the runs that start a new chunk.

    Boundaries are content-defined, so duplicate passages are split the same way. Periodic text
    would get a boundary at every period, so only some of those boundaries are kept.
    """
    local_minima = _sliding_minimum(
        np.pad(hashes, BOUNDARY_RADIUS), 2 * BOUNDARY_RADIUS + 1
    )
    candidate_idx = np.flatnonzero(hashes == local_minima)
    is_boundary = np.zeros(len(hashes), bool)
    is_boundary[candidate_idx] = run_start_mask(
        hashes[candidate_idx],
        sizes_to_offsets(run_lengths)[candidate_idx] // PERIODIC_WINDOWS,
    )
    return is_boundary


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _shared_window_ranges(
    shared: SharedKeys, ids, versions, starts, windows, run_lengths, cuts
) -> pa.Table:
    """Return, per chunk, the first window and window count of each range with shared minimisers."""
    shared_runs = np.sort(shared.holders)
    run_offsets = sizes_to_offsets(run_lengths)
    chunk_offsets = sizes_to_offsets(windows)
    run_to_chunk = (
        np.searchsorted(chunk_offsets, run_offsets[shared_runs], side="right") - 1
    )
    first_windows = run_offsets[shared_runs] - chunk_offsets[run_to_chunk]

    range_starts = run_start_mask(
        run_to_chunk,
        shared_runs - np.arange(len(shared_runs)),
        first_windows // MAX_CHUNK_WINDOWS,
    )
    range_starts = np.flatnonzero(range_starts | np.unpackbits(cuts)[shared_runs])
    range_lengths = np.add.reduceat(
        run_lengths[shared_runs].astype(np.int64), range_starts
    )
    first_ranges, ranges_per_chunk = runs(run_to_chunk[range_starts])
    chunk_idx = run_to_chunk[range_starts[first_ranges]]
    list_columns = [
        pa.ListArray.from_arrays(
            sizes_to_offsets(ranges_per_chunk), values.astype(np.int32)
        )
        for values in (first_windows[range_starts], range_lengths)
    ]
    columns = [ids[chunk_idx], versions[chunk_idx], starts[chunk_idx], *list_columns]
    return pa.table(columns, [*CHUNK_KEY, "firsts", "windows"])
