"""Exact, byte-level substring deduplication with a distributed suffix array.

Building a suffix array shuffles dozens of bytes per input byte, so it is built only over text that
may contain duplicates. A prefilter finds these candidate chunks, and identical chunks are
deduplicated. The difference-cover algorithm then sorts their suffixes, and comparing adjacent
suffixes identifies the substrings that occurred earlier.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.llm import exchange
from cartload.llm.arrays import merge_spans, sizes_to_offsets, ranges
from cartload.llm.census import SLICES_PER_PARTITION
from cartload.llm.difference_cover import (
    BLOCKS_PER_TASK,
    FIRST_AT_EDGE,
    REPEAT,
    RecursionLevel,
    encode_block,
    mark_repeats,
)
from cartload.llm.documents import (
    select_versioned_docs,
    unpack_row,
    repartition_if_small,
    total_text_bytes,
    join_findings,
)
from cartload.llm.sieve import CHUNK_KEY, find_candidate_chunks
from cartload.llm.text import prefix_hashes, slice_batches, to_utf8_bytes
from cartload.session import default_settings
from cartload.workspace import MaterializedTable

BLOCK_BYTES = 2 << 20
BYTES_PER_GAP, GAP_LENGTHS = 4096, 27
MIN_BYTES_PER_TASK = 1 << 18
MIN_SCRATCH_BYTES = 128 << 20
# Blocks are processed one at a time, so larger Arrow batches would only use more memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_SPANS = "doc_id long, version long, start long, end long, edge long"
# Matches an incomplete UTF-8 sequence at the start or end of a string.
_BROKEN_ENDS = (
    r"^[\x80-\xBF]+|([\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, scratch_ratio: float = 1.25
) -> DataFrame:
    """Remove from each ``text`` every ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings are matched on the UTF-8
    bytes of the original input, may overlap and never cross document boundaries. Adjacent suffixes
    are compared by 64-bit hashes of their first ``length`` bytes.

    Adds or overwrites two columns: ``removed``, the maximal removed spans as ``start`` and ``end``
    offsets, and ``kept``, the remaining bytes, which may include partial UTF-8 characters. Null
    text is treated as empty. Rows with a null id are excluded from matching and keep their text.
    Duplicate rows count as one document; different texts with the same id are ordered by hash.
    Texts are never truncated, and empty input produces empty output.

    Args:
        scratch_ratio: The maximum bytes a sort shuffles at once, relative to the corpus size.
    """
    texts = select_versioned_docs(docs).filter(
        F.isnotnull("doc_id") & (F.octet_length("text") >= length)
    )
    total_bytes = total_text_bytes(texts)
    chunk_columns = {
        "start": F.lit(0).cast("long"),
        "text": F.col("text").cast("binary"),
    }
    corpus = repartition_if_small(texts, total_bytes).withColumns(chunk_columns)
    with find_candidate_chunks(
        corpus, total_bytes, length, (length + 1) // 2, cut=True
    ) as chunks:
        unique = MaterializedTable(_deduplicate_chunks(chunks))
        duplicates = MaterializedTable(
            _chunk_bounds(chunks).join(unique.rows, CHUNK_KEY, "left_anti")
        ).rows
    # Many chunks matched only their exact duplicates. Few remain, so a finer prefilter is cheap.
    with unique as chunks:
        candidates = find_candidate_chunks(
            chunks, total_text_bytes(chunks), length, length - length // 8
        )
    scratch_bytes = max(int(scratch_ratio * total_bytes), MIN_SCRATCH_BYTES)
    spans = duplicates.unionByName(
        _find_duplicate_spans(candidates, length, scratch_bytes)
    )

    by_doc = spans.groupBy("doc_id", "version")
    doc_spans = by_doc.agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    doc_spans = doc_spans.select(
        "doc_id", "version", _merge_spans(F.col("spans")).alias("removed")
    )
    joined = join_findings(docs, doc_spans.hint("shuffle_hash"))
    removed = F.coalesce("removed", F.array())
    return unpack_row(
        joined,
        {"removed": removed, "kept": _remove_byte_spans(F.col("row.text"), removed)},
    )


def remove_spans(text: Column, removed: Column) -> Column:
    """Delete the ``removed`` byte spans from a text, along with any characters that they split."""

    def trim_partial_chars(segment: Column) -> Column:
        trimmed = F.regexp_replace(F.decode(segment, "ISO-8859-1"), _BROKEN_ENDS, "")
        return F.encode(trimmed, "ISO-8859-1")

    remaining_text = _remove_byte_spans(text, removed, trim_partial_chars).cast(
        "string"
    )
    return F.when(F.size(removed) > 0, remaining_text).otherwise(text)


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return the earliest chunk for each distinct text."""
    earliest = chunks.groupBy(F.xxhash64("text"), "text").agg(
        F.min(F.struct(*CHUNK_KEY)).alias("piece")
    )
    return earliest.select("piece.*", "text")


def _chunk_bounds(chunks: DataFrame) -> DataFrame:
    return chunks.select(
        *CHUNK_KEY, (F.col("start") + F.octet_length("text")).alias("end")
    )


def _find_duplicate_spans(
    candidates: MaterializedTable, length: int, scratch_bytes: int
) -> DataFrame:
    """Return the spans covered by ``length``-byte windows that also occur earlier in the chunks."""
    with candidates as chunks:
        num_chunks = chunks.count()
        n_bytes = total_text_bytes(chunks)
        if not num_chunks:
            return chunks.sparkSession.createDataFrame([], _SPANS).drop("edge")
        cores = chunks.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            min(cores, n_bytes // MIN_BYTES_PER_TASK),
            n_bytes // BLOCK_BYTES // BLOCKS_PER_TASK,
            1,
        )
        ordered = chunks.repartitionByRange(num_tasks, *CHUNK_KEY).sortWithinPartitions(
            *CHUNK_KEY
        )
        block_table = MaterializedTable(
            ordered.mapInArrow(partial(_pack_blocks, length), exchange.MESSAGE_SCHEMA)
        )
    with block_table as blocks, default_settings(blocks.sparkSession, SMALL_BATCHES):
        top_level = RecursionLevel(
            blocks,
            blocks.count(),
            alphabet=256,
            length=n_bytes,
            wanted=n_bytes - num_chunks * (length - 1),
            stretches=num_chunks,
            depth=length,
            scratch_bytes=scratch_bytes,
        )
        spans = mark_repeats(
            top_level, partial(_to_document_spans, length), _SPANS
        ).rows

    # Each bucket has only two boundaries, so these window partitions stay small even for hot keys.
    row_number = F.row_number().over(Window.partitionBy("edge").orderBy(*CHUNK_KEY))
    boundary_spans = spans.filter(F.isnotnull("edge")).withColumn("place", row_number)
    boundary_duplicates = boundary_spans.filter(F.col("place") > 1).drop("place")
    return spans.filter(F.isnull("edge")).unionByName(boundary_duplicates).drop("edge")


def _pack_blocks(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate chunks into blocks, numbered in corpus order.

    Random padding stops periodic text from aligning with the difference cover and skewing buckets.
    """
    first_block_id = TaskContext.get().partitionId() * SLICES_PER_PARTITION
    for block_id, batch in enumerate(
        slice_batches(batches, size=BLOCK_BYTES), first_block_id
    ):
        texts, rng = to_utf8_bytes(batch["text"]), np.random.default_rng(block_id)
        sizes = np.array([len(text) for text in texts])
        has_gap = rng.random(len(sizes)) < sizes / BYTES_PER_GAP
        gaps = has_gap * rng.integers(0, GAP_LENGTHS, len(sizes))
        offsets = sizes_to_offsets(sizes + gaps)
        is_window_start = np.zeros(offsets[-1], bool)
        is_window_start[ranges(offsets[:-1], sizes - (length - 1))] = True
        padded = b"".join(
            text + bytes(gap) for text, gap in zip(texts, gaps.tolist(), strict=True)
        )
        symbols = np.frombuffer(padded, np.uint8)
        keys = [batch[name].to_numpy() for name in CHUNK_KEY]
        yield from encode_block(
            block_id, symbols, is_window_start, offsets, *keys
        ).to_batches()


def _to_document_spans(
    length: int, places, marks, symbols, wanted, offsets, ids, versions, starts
) -> pa.Table:
    """Map a block's duplicates to document spans, with the hash of unresolved ones in ``edge``."""
    duplicates = places[marks == REPEAT].astype(np.int64)
    boundaries = places[marks == FIRST_AT_EDGE].astype(np.int64)
    begins, ends = merge_spans(duplicates, duplicates + 1)
    boundary_bytes = symbols[
        ranges(boundaries, np.full(len(boundaries), length))
    ].tobytes()
    hashes = prefix_hashes(boundary_bytes, length)[::length].view(np.int64)
    edge = pa.array([None] * len(begins) + hashes.tolist(), pa.int64())

    begins = np.concatenate([begins, boundaries])
    ends = np.concatenate([ends, boundaries + 1])
    chunk_idx = np.searchsorted(offsets, begins, side="right") - 1
    shift = starts[chunk_idx] - offsets[chunk_idx]
    columns = [
        ids[chunk_idx],
        versions[chunk_idx],
        begins + shift,
        ends + shift + length - 1,
        edge,
    ]
    return pa.table(columns, [*CHUNK_KEY, "end", "edge"])


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent sorted spans. Spans share no windows, so none are nested."""

    def is_first(span: Column, index: Column) -> Column:
        return F.coalesce(F.get(spans, index - 1).end < span.start, F.lit(True))

    def is_last(span: Column, index: Column) -> Column:
        return F.coalesce(span.end < F.get(spans, index + 1).start, F.lit(True))

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first.start.alias("start"), last.end.alias("end"))

    return F.zip_with(F.filter(spans, is_first), F.filter(spans, is_last), build_span)


def _remove_byte_spans(
    text: Column, removed: Column, trim: Callable = lambda x: x
) -> Column:
    """Concatenate the byte segments outside the ``removed`` spans, applying ``trim`` to each."""

    def concat_segments(data: Column) -> Column:
        starts = F.array_prepend(removed.end, F.lit(0).cast("long"))
        ends = F.array_append(removed.start, F.octet_length(data).cast("long"))

        def extract_segment(start: Column, end: Column) -> Column:
            return trim(F.substr(data, start + 1, end - start)).cast("string")

        return F.concat_ws("", F.zip_with(starts, ends, extract_segment)).cast("binary")

    # Wrap the text in an array so that it is cast to binary once instead of once per segment.
    return F.transform(
        F.array(F.coalesce(text, F.lit("")).cast("binary")), concat_segments
    )[0]
