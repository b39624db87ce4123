"""Synthetic document generators and pure-Python reference implementations of the operators."""

import itertools
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartload.sources.tables import literal_table

SYLLABLES = "ba ko ri mu ne ta lo si ve du ché ño gü pa ze fi".split()


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return literal_table(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` pseudo-words. Texts with different seeds share no long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_shingles(text: str | None) -> frozenset[tuple[bytes, ...]]:
    words = reference_words(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def reference_pairs(texts: dict[int, str | None]) -> list[tuple[int, int, float]]:
    """Return exact and near-duplicate pairs with their Jaccard similarity.

    Documents with identical shingles are paired with their group's representative, the lowest ID.
    Representatives are paired with each other when their similarity is at least 0.75.
    """
    representatives, pairs = {}, []
    for doc_id in sorted(texts):
        if (
            shingles := reference_shingles(texts[doc_id])
        ) and representatives.setdefault(shingles, doc_id) != doc_id:
            pairs.append((representatives[shingles], doc_id, 1.0))
    for (left, left_id), (right, right_id) in itertools.combinations(
        representatives.items(), 2
    ):
        if (jaccard := len(left & right) / len(left | right)) >= 0.75:
            pairs.append((left_id, right_id, jaccard))
    return sorted(pairs)


def reference_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and connected component ID by comparing all pairs."""
    shingle_sets = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if left and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)):
            overlap = len(left & right)
            if 100 * overlap >= 75 * (len(left) + len(right) - overlap):
                low, high = sorted((components[left_id], components[right_id]))
                if low != high:
                    components = {
                        key: low if label == high else label
                        for key, label in components.items()
                    }
    return {doc_id: (len(shingle_sets[doc_id]), components[doc_id]) for doc_id in texts}


def reference_repeats(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[list, bytes]]:
    """Remove previously seen byte windows; return each document's removed spans and kept bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\x01" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = (spans, remaining_bytes)
    return results
