"""Detect licence texts and notices using the Dice coefficient of word bigrams.

The scan is a single projection of built-in functions with the templates as a literal, so it needs
no join or shuffle. Exact bounds prune most comparisons: a text must contain one of a template's
anchor words and enough of its bigrams, and a passage is only compared with templates of similar
size. Sliding windows are scored from cumulative counts, so their cost is independent of their width.
"""

import json
import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.documents import unpack_row
from cartload.llm.licence_templates import COMMON_LICENCES, LicenceTemplate

# The templates are serialized with every task, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 8_000_000

# A line containing only comment markers also ends a paragraph.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_END = rf"[.!?]\s|{_PARAGRAPH_END}"
_NEGATION_PATTERN = r"(^| )(not|never|nor|no longer|(is|are|was|were)n t)$"
_COMPILED_TEMPLATES_TYPE = """array<struct<
    licence: string, is_full: boolean, bigrams: array<string>, anchors: array<string>,
    width: int, least: int, most: int>>"""
_FINDINGS_TYPE = "array<struct<is_notice: boolean, rank: double, licence: string>>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = COMMON_LICENCES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the ``licences`` detected in each row's ``text``, the best ``licence`` and its ``dice``.

    Each template is compared with every sentence, line and paragraph, with the whole text, and with
    every sliding window of the template's word count. A match needs a Dice coefficient of at least
    ``threshold``. Case, punctuation and the spelling of "licence" are ignored. Ties are broken
    alphabetically by identifier.

    Full-text matches rank above notice matches, then by descending Dice coefficient. Because
    licences are similar to each other, a match is dropped if higher-ranked matches cover at least
    half of it. It is also dropped if it directly follows a negation in the same sentence, as in
    "not released under".

    A text with no match, including null or empty text, gets an empty ``licences`` array and null in
    the other two columns. Each row is scanned independently, regardless of length. Existing columns
    with the output names are overwritten, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    compiled = _compile_templates(
        docs.sparkSession, templates, Fraction(str(threshold))
    )
    compiled = [
        template | {"anchors": _select_anchor_words(template)} for template in compiled
    ]
    templates_col = F.from_json(F.lit(json.dumps(compiled)), _COMPILED_TEMPLATES_TYPE)
    anchors = sorted({word for template in compiled for word in template["anchors"]})
    text = F.col("text")

    def scan_text(text_anchors: Column) -> Column:
        candidates = F.filter(
            templates_col,
            lambda template: F.arrays_overlap(text_anchors, template.anchors),
        )
        return F.when(
            F.size(text_anchors) > 0, _detect_licences(text, candidates, threshold)
        )

    text_anchors = F.array_distinct(
        F.filter(_tokenize(text), lambda word: word.isin(anchors))
    )
    matches = F.coalesce(_let(text_anchors, scan_text), F.array())
    scanned = docs.select(F.struct("*").alias("row"), matches.alias("matches"))

    best = F.array_min("matches")
    licences = F.array_sort(F.array_distinct("matches.licence"))
    return unpack_row(
        scanned, {"licence": best.licence, "dice": -best.rank, "licences": licences}
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]++"), 0)


def _to_bigrams(words: Column) -> Column:
    """Return the bigrams in order, with duplicates. ``start`` and ``width`` always count bigrams."""
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, i: F.concat_ws(" ", F.get(words, i), word)
    )


def _detect_licences(text: Column, templates: Column, threshold: float) -> Column:
    """Return each detected ``licence`` with its negated Dice as ``rank``. May be null if none."""

    def match_bigrams(bigrams: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            passage_matches = _passage_matches(text, bigrams, candidates, threshold)
            matches = F.concat(
                passage_matches, _window_matches(bigrams, candidates, threshold)
            )
            return F.when(
                F.size(candidates) > 0,
                _filter_matches(matches, text, bigrams, candidates),
            )

        return _let(
            _let(F.array_distinct(bigrams), select_candidates), match_candidates
        )

    def select_candidates(bigram_set: Column) -> Column:
        return F.filter(
            templates,
            lambda template: (F.size(bigram_set) >= template.least)
            & (
                F.size(F.array_intersect(bigram_set, template.bigrams))
                >= template.least
            ),
        )

    return _let(_let(_tokenize(text), _to_bigrams), match_bigrams)


def _dice_coefficient(overlap: Column, size: Column, template: Column) -> Column:
    return 2 * overlap / (size + F.size(template.bigrams))


def _match_struct(
    template: Column, template_idx: Column, dice: Column, start: Column, width: Column
) -> Column:
    """Build a match for the template at ``template_idx``. Matches sort best first, then widest."""
    return _named_struct(
        is_notice=~template.is_full,
        rank=-dice,
        narrowness=-width,
        licence=template.licence,
        start=start,
        width=width,
        number=template_idx,
    )


def _spans(text: Column, delimiter: str) -> Column:
    """Split the text and return the ``start`` and ``width`` of each part that contains a bigram."""
    word_counts = F.transform(
        F.split(text, delimiter), lambda part: F.size(_tokenize(part))
    )
    widths = F.transform(
        F.array_remove(word_counts, 0),
        lambda count: F.concat(F.array(count - 1), F.array_repeat(F.lit(0), count - 1)),
    )
    spans = F.transform(
        F.flatten(widths), lambda width, i: _named_struct(start=i, width=width)
    )
    return F.filter(spans, lambda span: span.width > 0)


def _passage_matches(
    text: Column, bigrams: Column, templates: Column, threshold: float
) -> Column:
    """Match each sentence, line, paragraph and the whole text to its most similar template."""

    def find_best_match(span: Column) -> Column:
        def score_template(
            bigram_set: Column, template: Column, template_idx: Column
        ) -> Column:
            dice = _dice_coefficient(
                F.size(F.array_intersect(bigram_set, template.bigrams)),
                F.size(bigram_set),
                template,
            )
            size_in_bounds = F.size(bigram_set).between(template.least, template.most)
            return F.when(
                size_in_bounds,
                _match_struct(template, template_idx, dice, span.start, span.width),
            )

        return _let(
            F.array_distinct(F.slice(bigrams, span.start + 1, span.width)),
            lambda bigram_set: F.array_min(
                F.transform(templates, lambda t, i: score_template(bigram_set, t, i))
            ),
        )

    passage_spans = [
        _spans(text, delimiter) for delimiter in (_SENTENCE_END, "\n", _PARAGRAPH_END)
    ]
    document_span = F.array(_named_struct(start=F.lit(0), width=F.size(bigrams)))
    matches = F.transform(F.concat(*passage_spans, document_span), find_best_match)
    return F.filter(matches, lambda match: -match.rank >= threshold)


def _window_matches(bigrams: Column, templates: Column, threshold: float) -> Column:
    """Match each template against every sliding window of the same width."""

    def match_template(index: Column, template: Column, template_idx: Column) -> Column:
        overlaps, sizes = (
            _distinct_per_window(entries.places, template.width, F.size(bigrams))
            for entries in (_look_up_bigrams(index, template.bigrams), index)
        )
        scores = F.zip_with(
            overlaps,
            sizes,
            lambda overlap, size: _dice_coefficient(overlap, size, template),
        )
        matches = F.transform(
            scores,
            lambda dice, start: F.when(
                dice >= threshold,
                _match_struct(template, template_idx, dice, start, template.width),
            ),
        )
        valid_matches = F.filter(matches, lambda match: match.isNotNull())
        return F.when(template.width <= F.size(bigrams), valid_matches).otherwise(
            F.array()
        )

    return _let(
        _build_bigram_index(bigrams),
        lambda index: F.flatten(
            F.transform(templates, lambda t, i: match_template(index, t, i))
        ),
    )


def _build_bigram_index(bigrams: Column) -> Column:
    """Build an inverted index from each distinct ``bigram`` to its sorted positions (``places``)."""

    def group_by_bigram(entries: Column) -> Column:
        def mark_group_end(entry: Column, i: Column) -> Column:
            same_as_next = F.get(entries, i + 1).bigram == entry.bigram
            return F.when(same_as_next, 0).otherwise(i + 1)

        def build_index_entry(start: Column, size: Column, _: Column) -> Column:
            positions = F.slice(entries, start + 1, size).place
            return _named_struct(bigram=F.get(entries, start).bigram, places=positions)

        return _map_intervals(
            F.array_remove(F.transform(entries, mark_group_end), 0), build_index_entry
        )

    occurrences = F.transform(
        bigrams, lambda bigram, i: _named_struct(bigram=bigram, place=i)
    )
    return _let(F.sort_array(occurrences), group_by_bigram)


def _look_up_bigrams(index: Column, bigrams: Column) -> Column:
    """Return the index entries for ``bigrams``, found by sorting each right after an empty marker."""
    no_positions = F.array().cast("array<int>")
    markers = F.transform(
        bigrams, lambda bigram: _named_struct(bigram=bigram, places=no_positions)
    )
    return _let(
        F.sort_array(F.concat(index, markers)),
        lambda merged: F.filter(
            merged, lambda entry, i: F.get(merged, i - 1).bigram == entry.bigram
        ),
    )


def _distinct_per_window(
    position_lists: Column, width: Column, n_positions: Column
) -> Column:
    """For each sliding window over ``n_positions``, count the lists with a position inside it.

    The count is the cumulative number of times a list entered the window minus the times one exited.
    """

    def count_prior_crossings(neighbour_offset: int) -> Column:
        def filter_by_gap(positions: Column) -> Column:
            return F.filter(
                positions,
                lambda pos, i: F.coalesce(
                    F.abs(F.get(positions, i + neighbour_offset) - pos), width
                )
                >= width,
            )

        crossings = F.concat(
            F.sort_array(F.flatten(F.transform(position_lists, filter_by_gap))),
            F.array(n_positions),
        )
        stops = F.transform(crossings, lambda pos: pos + 1)
        return F.flatten(
            _map_intervals(stops, lambda _, size, count: F.array_repeat(count, size))
        )

    n_windows = n_positions - width + 1
    entry_counts = F.slice(count_prior_crossings(-1), width + 1, n_windows)
    exit_counts = F.slice(count_prior_crossings(1), 1, n_windows)
    return F.zip_with(
        entry_counts, exit_counts, lambda entered, exited: entered - exited
    )


def _map_intervals(
    stops: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``func(start, size, index)`` to consecutive intervals bounded by 0 and sorted ``stops``."""

    def apply_to_intervals(boundaries: Column) -> Column:
        return F.transform(
            F.slice(boundaries, 2, F.size(boundaries)),
            lambda stop, i: func(F.get(boundaries, i), stop - F.get(boundaries, i), i),
        )

    return _let(F.concat(F.array(F.lit(0)), stops), apply_to_intervals)


def _filter_matches(
    matches: Column, text: Column, bigrams: Column, templates: Column
) -> Column:
    """Return findings for matches that are neither negated nor at least half covered by better ones.

    A match covers the text from the first bigram it shares with its template to the last shared
    bigram that is not a repeat, so a window that extends further does not suppress adjacent matches.
    """

    def build_mask(char: str, count: Column) -> Column:
        return F.repeat(F.lit(char), count).cast("binary")

    def process_match(word_offsets: Column, state: Column, match: Column) -> Column:
        span_bigrams = F.slice(bigrams, match.start + 1, match.width)

        def find_bounds(shared_bigrams: Column) -> Column:
            positions = (
                F.array_position(span_bigrams, F.element_at(shared_bigrams, i))
                for i in (1, -1)
            )
            return F.array(*(match.start + pos.cast("int") - 1 for pos in positions))

        def update_state(bounds: Column) -> Column:
            first, last = bounds[0], bounds[1]
            offset = F.get(word_offsets, first)
            preceding_words = F.when(offset > 1, F.get(bigrams, first - 2)).when(
                offset == 1, F.substring_index(F.get(bigrams, first - 1), " ", 1)
            )
            finding = _named_struct(
                is_notice=match.is_notice, rank=match.rank, licence=match.licence
            )
            findings = F.array_union(state.found, F.array(finding))
            full_text_spans = F.array_append(
                state.full, _named_struct(start=first, stop=last + 1)
            )
            return _named_struct(
                covered=F.overlay(
                    state.covered, build_mask("x", last - first + 1), first + 1
                ),
                full=F.when(match.is_notice, state.full).otherwise(full_text_spans),
                found=F.when(
                    preceding_words.rlike(_NEGATION_PATTERN), state.found
                ).otherwise(findings),
            )

        def covers_half(span: Column) -> Column:
            stop = F.least(span.stop, match.start + match.width)
            return 2 * (stop - F.greatest(span.start, match.start)) >= match.width

        # Fast path: most full-text windows overlap an earlier match, which avoids scanning the mask.
        is_suppressed = ~match.is_notice & F.exists(state.full, covers_half)
        span_mask = F.substring(state.covered, match.start + 1, match.width).cast(
            "string"
        )
        is_mostly_uncovered = (
            2 * F.length(F.replace(span_mask, F.lit("-"))) < match.width
        )
        shared_bigrams = F.array_intersect(
            span_bigrams, F.get(templates, match.number).bigrams
        )
        return F.when(
            ~is_suppressed & is_mostly_uncovered,
            _let(_let(shared_bigrams, find_bounds), update_state),
        ).otherwise(state)

    # Compute each word's zero-based offset within its sentence.
    sentences = F.transform(F.split(text, _SENTENCE_END), _tokenize)
    word_offsets = F.flatten(
        F.transform(sentences, lambda words: F.transform(words, lambda _, i: i))
    )
    initial_state = _named_struct(
        covered=build_mask("-", F.size(bigrams)),
        full=F.array().cast("array<struct<start: int, stop: int>>"),
        found=F.array().cast(_FINDINGS_TYPE),
    )
    return _let(
        word_offsets,
        lambda offsets: F.aggregate(
            F.sort_array(matches),
            initial_state,
            lambda state, match: process_match(offsets, state, match),
        ),
    ).found


def _compile_templates(
    spark: SparkSession, templates: Sequence[LicenceTemplate], threshold: Fraction
) -> list[dict]:
    """Compute each template's bigrams and the size bounds (``least``, ``most``) for a match.

    The overlap cannot exceed the smaller bigram set, which bounds the size ratio by t / (2 - t).
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_CHARACTERS} characters")
    texts = F.from_json(
        F.lit(json.dumps([template.text for template in templates])), "array<string>"
    )
    one_row = spark.range(1, numPartitions=1)
    template_bigrams = one_row.select(
        F.transform(F.transform(texts, _tokenize), _to_bigrams)
    ).first()[0]
    ratio = threshold / (2 - threshold)
    return [
        {
            "licence": template.licence,
            "is_full": template.is_full,
            "bigrams": distinct_bigrams,
            "width": len(bigrams),
            "least": math.ceil(len(distinct_bigrams) * ratio),
            "most": math.floor(len(distinct_bigrams) / ratio),
        }
        for template, bigrams in zip(templates, template_bigrams, strict=True)
        if (distinct_bigrams := sorted(set(bigrams)))
    ]


def _select_anchor_words(template: dict) -> list[str]:
    """Select the template's longest words until too few bigrams remain to match without them."""
    remaining = [bigram.split(" ") for bigram in template["bigrams"]]
    anchors = []
    while len(remaining) >= template["least"]:
        anchors.append(max((word for pair in remaining for word in pair), key=len))
        remaining = [pair for pair in remaining if anchors[-1] not in pair]
    return anchors
