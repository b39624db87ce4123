"""Tests for the licence scan against a brute-force comparison of every passage and template."""

import itertools
import random
import re
from collections import Counter

import pytest

from cartload.llm import queries
from cartload.llm.licence_templates import (
    COMMON_LICENCES,
    FULL_TEXTS,
    NOTICE_PARAGRAPHS,
    LicenceTemplate,
)
from cartload.llm.licences import scan_licences
from cartload.llm.tables import read_table
from tests.llm.corpus import replace_random_words, generate_text, table


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def bigrams(text):
    return list(itertools.pairwise(tokenize(text)))


TEMPLATES = [
    (template, set(bigrams(template.text)), len(bigrams(template.text)))
    for template in COMMON_LICENCES
]


def spans(parts):
    offsets = itertools.accumulate((len(tokenize(part)) for part in parts), initial=0)
    return {
        (start, stop - 1) for start, stop in itertools.pairwise(offsets) if stop > start
    }


def window_counts(doc_bigrams, template_bigrams, width):
    counts, n_shared, n_distinct = Counter(), 0, 0
    for i, bigram in enumerate(doc_bigrams):
        counts[bigram] += 1
        if counts[bigram] == 1:
            n_shared = n_shared + (bigram in template_bigrams)
            n_distinct = n_distinct + 1
        if i >= width - 1:
            yield n_shared, n_distinct
            oldest = doc_bigrams[i - width + 1]
            counts[oldest] -= 1
            if counts[oldest] == 0:
                n_shared = n_shared - (oldest in template_bigrams)
                n_distinct = n_distinct - 1


def reference_matches(text, threshold):
    doc_bigrams = bigrams(text)
    paragraphs = re.split(r"\n[^\w\n]*\n", text)
    sentences = [
        sentence
        for paragraph in paragraphs
        for sentence in re.split(r"[.!?]\s", paragraph)
    ]
    passage_spans = set().union(
        *map(spans, (sentences, text.split("\n"), paragraphs, [text]))
    )

    def match_template(start, stop, template, template_bigrams, n_shared, n_distinct):
        dice = 2 * n_shared / (n_distinct + len(template_bigrams))
        match = (
            not template.is_full,
            -dice,
            start - stop,
            template.licence,
            start,
            stop,
            template_bigrams,
        )
        return [match] * (dice >= threshold)

    for start, stop in passage_spans:
        span_bigrams = set(doc_bigrams[start:stop])
        candidates = []
        for template, template_bigrams, _ in TEMPLATES:
            candidates += match_template(
                start,
                stop,
                template,
                template_bigrams,
                len(span_bigrams & template_bigrams),
                len(span_bigrams),
            )
        yield from sorted(candidates, key=lambda match: match[:-1])[:1]
    for template, template_bigrams, width in TEMPLATES:
        # The full text's overlap with a template is an upper bound on any window's overlap.
        if (
            2 * len(template_bigrams.intersection(doc_bigrams)) / len(template_bigrams)
            >= threshold
        ):
            for start, counts in enumerate(
                window_counts(doc_bigrams, template_bigrams, width)
            ):
                yield from match_template(
                    start, start + width, template, template_bigrams, *counts
                )


def reference_scan(text, threshold):
    doc_bigrams = bigrams(text)
    covered = bytearray(len(text))
    matches = []
    ranked = sorted(reference_matches(text, threshold), key=lambda match: match[:-1])
    for is_notice, neg_dice, _, licence, start, stop, template_bigrams in ranked:
        if 2 * covered.count(1, start, stop) < stop - start:
            first_positions = {
                doc_bigrams[i]: i
                for i in reversed(range(start, stop))
                if doc_bigrams[i] in template_bigrams
            }
            for i in range(
                min(first_positions.values()), max(first_positions.values()) + 1
            ):
                covered[i] = 1
            matches.append((is_notice, neg_dice, licence))
    _, neg_dice, licence = min(matches, default=(None, None, None))
    return licence, neg_dice and -neg_dice, sorted({name for *_, name in matches})


def collect_scan_results(scanned):
    return {
        row.doc_id: (row.licence, row.dice, row.licences) for row in scanned.collect()
    }


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    actual = collect_scan_results(queries.licence_scan(spark, sample_dir))
    assert actual == {row.doc_id: reference_scan(row.text or "", 0.8) for row in docs}
    assert len({licence for licence, _, _ in actual.values()}) > 3


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_and_anchor_pruning_preserves_matches_for_corrupted_notices(
    spark, threshold
):
    rng, texts = random.Random(0), {}
    for doc_id, template in enumerate(COMMON_LICENCES * 3):
        words = template.text.split()[rng.randrange(2) :]
        notice = replace_random_words(
            " ".join(words), doc_id, rng.randrange(len(words) // 4 + 1)
        )
        texts[doc_id] = (
            f"{notice} {generate_text(doc_id, rng.randrange(len(words)))}\n{generate_text(doc_id, 9)}"
        )
    actual = collect_scan_results(
        scan_licences(table(spark, texts.items()), threshold=threshold)
    )
    assert actual == {
        doc_id: reference_scan(text, threshold) for doc_id, text in texts.items()
    }


def test_handles_wrapped_headers_trailing_notices_and_edge_case_rows(spark):
    header = "\n".join(
        f"# {line.strip()}" for line in NOTICE_PARAGRAPHS["GPL-3.0"].split("\n")
    )
    rows = [
        (
            1,
            f"# A made-up program of many words\n{header}\n#\n{generate_text(1, 200)}",
            0,
        ),
        (
            2,
            f"{generate_text(2, 20_000)}\nRELEASED UNDER THE MIT LICENCE!\nAll rights reserved",
            0,
        ),
        (3, None, 0),
        (3, None, 0),
        (None, "", 0),
    ]
    scanned = scan_licences(
        table(spark, rows, "doc_id long, text string, licence int")
    ).collect()
    expected = [["GPL-3.0"], ["All-Rights-Reserved", "MIT"], [], [], []]
    assert [row.licences for row in scanned] == expected
    assert [row.licence for row in scanned] == [
        "GPL-3.0",
        "All-Rights-Reserved",
        None,
        None,
        None,
    ]


def test_detects_inline_notices_and_spdx_tags(spark):
    # The copyright holder is fictional.
    cases = {
        "Copyright 2020 Example Tools and its contributors. All rights reserved.": [
            "All-Rights-Reserved"
        ],
        f"{generate_text(1, 40)}. Released under the\nMIT License. {generate_text(2, 40)}": [
            "MIT"
        ],
        f"// SPDX-License-Identifier: GPL-3.0-or-later\n{generate_text(3, 40)}": [
            "GPL-3.0"
        ],
        "// SPDX-License-Identifier: Zlib": [],
        "Mind the terms. This is not released under the MIT License.": [],
    }
    scanned = scan_licences(table(spark, enumerate(cases))).orderBy("doc_id").collect()
    assert [row.licences for row in scanned] == list(cases.values())


def test_notice_embedded_in_sentence_matches_only_its_licence(spark):
    # The copyright holder and licence statements are fictional.
    gpl = "is licensed under the GNU General Public License, version 3"
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Example Inc, released under the MIT License, see the file": [
            "MIT"
        ],
        f"{generate_text(1, 40)} {gpl} {generate_text(2, 40)}": ["GPL-3.0"],
        f"{gpl} " * 500: ["GPL-3.0"],
        f"The code {gpl} and the art is released under CC BY-NC 4.0": [
            "CC-BY-NC-4.0",
            "GPL-3.0",
        ],
        "Use it or not. Released under the MIT License since the first day": ["MIT"],
        "This tool of ours is no longer licensed under the Apache License, Version 2.0": [],
    }
    scanned = scan_licences(table(spark, enumerate(cases))).orderBy("doc_id").collect()
    assert [row.licences for row in scanned] == list(cases.values())
    assert {row.dice for row in scanned if row.licences} == {1.0}


def test_detects_notice_paragraph_in_single_line_document(spark):
    lines = [
        f"{generate_text(1, 90)} {text} {generate_text(2, 90)}".split()
        for text in NOTICE_PARAGRAPHS.values()
    ]
    actual = collect_scan_results(
        scan_licences(table(spark, enumerate(map(" ".join, lines))))
    )
    assert actual == {
        doc_id: (name, 1.0, [name]) for doc_id, name in enumerate(NOTICE_PARAGRAPHS)
    }


def test_full_text_matches_its_licence_and_not_related_licences(spark):
    names, texts = [], []
    for name, text in FULL_TEXTS.items():
        single_line = " ".join(
            f"{generate_text(1, 400)} {text} {generate_text(2, 400)}".split()
        )
        texts += [text, text.partition("END OF TERMS")[0], single_line]
        names += [name] * 3
    actual = collect_scan_results(scan_licences(table(spark, enumerate(texts))))
    assert actual == {doc_id: (name, 1.0, [name]) for doc_id, name in enumerate(names)}
    assert {
        "Apache-2.0",
        "CC0-1.0",
        "GPL-1.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
    } < set(names)


def test_full_text_outranks_notices_without_suppressing_adjacent_matches(spark):
    # The copyright holder is fictional.
    bsd = FULL_TEXTS["BSD-3-Clause"].replace("the copyright holder", "Example")
    cases = {
        f"All rights reserved.\n{bsd}": (
            "BSD-3-Clause",
            ["All-Rights-Reserved", "BSD-3-Clause"],
        ),
        FULL_TEXTS["MIT"] + FULL_TEXTS["LGPL-2.1"]: ("LGPL-2.1", ["LGPL-2.1", "MIT"]),
        f"{FULL_TEXTS['MPL-2.0']} Released under the ISC License": (
            "MPL-2.0",
            ["ISC", "MPL-2.0"],
        ),
    }
    scanned = scan_licences(table(spark, enumerate(cases))).orderBy("doc_id").collect()
    assert [(row.licence, row.licences) for row in scanned] == list(cases.values())


def test_handles_custom_templates_no_templates_and_empty_input(spark):
    docs = table(spark, [(1, "free for all good uses")])
    custom_templates = [
        LicenceTemplate("Good", "Free for all good uses."),
        LicenceTemplate("Wordless", "..."),
    ]
    assert collect_scan_results(scan_licences(docs, custom_templates)) == {
        1: ("Good", 1.0, ["Good"])
    }
    assert collect_scan_results(scan_licences(docs, [])) == {1: (None, None, [])}
    assert collect_scan_results(scan_licences(table(spark, []))) == {}
