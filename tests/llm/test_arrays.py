"""Tests for the NumPy helpers used by the corpus operators."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartload.llm import exchange
from cartload.llm.arrays import merge_spans, radix_argsort
from cartload.llm.text import prefix_hashes, hash_words

property_settings = settings(deadline=None, database=None, derandomize=True)
uint64_values = st.one_of(st.integers(0, 3), st.integers(0, 2**64 - 1))
texts = st.lists(
    st.sampled_from([b"a", b"A", b" ", b"\x0b", b"\0", "É".encode(), b"x" * 31])
)


@property_settings
@given(st.lists(st.tuples(uint64_values, uint64_values, uint64_values)))
def test_radix_argsort_is_stable_across_multiple_uint64_columns(rows):
    columns = np.array(rows, np.uint64).reshape(-1, 3).T
    assert radix_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@property_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + sizes)
    covered = [
        position
        for span in zip(merged_starts, merged_ends, strict=True)
        for position in range(*span)
    ]
    assert covered == sorted(
        {start + offset for start, size in spans for offset in range(size)}
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@property_settings
@given(st.lists(texts.map(b"".join), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(documents):
    expected = [text.lower().split() for text in documents]
    hashes, counts = hash_words(documents)
    pairs = set(zip(sum(expected, []), hashes.tolist(), strict=True))
    assert counts.tolist() == [len(words) for words in expected]
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


def test_prefix_hashes_do_not_collide_on_thue_morse_sequence():
    data = bytes(97 + i.bit_count() % 2 for i in range(5000))
    for length in (1, 7, 8, 9, 100, 1024):
        hashes = prefix_hashes(data, length)[: len(data) - length + 1].tolist()
        pairs = {
            (data[start : start + length], value) for start, value in enumerate(hashes)
        }
        assert len(pairs) == len(dict(pairs)) == len(set(hashes))


def test_pack_records_groups_by_target_and_preserves_order():
    packed = exchange.pack_records(np.arange(5), np.array([7, 2, 7, 2, 9]), sender=4)
    records, senders = exchange.unpack_records(packed.slice(1), np.dtype(int))
    assert packed["target"].to_pylist() == [2, 7, 9]
    assert (records.tolist(), senders.tolist()) == ([0, 2, 4], [4, 4, 4])
