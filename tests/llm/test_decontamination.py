"""Tests for detecting verbatim and re-parameterised benchmark items, using synthetic questions."""

import re

import pytest

from cartload.llm import queries
from cartload.llm.decontamination import REPARAMETERISED, VERBATIM, flag_contamination
from cartload.llm.tables import read_table
from cartload.llm.templates import NAME, NUMBER, UNIT, WORD, tokenise
from cartload.operators import skew
from tests.llm.corpus import generate_text, table

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} {} to school and {} rides {} {} more. How far does {} travel to meet {}?"
SAMPLE_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", 3, "miles", "Tom", 12, "miles", "Mara", "Tom"
)
SHORT_QUESTION = "which river flows through the capital of the élan valley"


def matches(spark, texts, items):
    flagged = flag_contamination(
        table(spark, enumerate(texts)), table(spark, items, ITEMS_SCHEMA)
    )
    return [(row.match, row.item_id) for row in flagged.orderBy("doc_id").collect()]


def test_classifies_tokens_regardless_of_position():
    kinds = tokenise(["The Émile paid $1,250.50 for twelve KG. Then".encode()]).kinds
    assert kinds.tolist() == [WORD, NAME, WORD, NUMBER, WORD, NUMBER, UNIT, WORD]


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_matches_only_verbatim_copies_and_consistent_substitutions(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    cases = {
        f"{generate_text(1, 20_000)} {SAMPLE_QUESTION}": (VERBATIM, 1),
        SAMPLE_QUESTION.upper().replace(" ", " ,\n"): (VERBATIM, 1),
        QUESTION_TEMPLATE.format("Zoë", 4.5, "km", "Li", "nine", "km", "Zoë", "Li"): (
            REPARAMETERISED,
            1,
        ),
        QUESTION_TEMPLATE.format("Zoë", 4.5, "km", "Li", "nine", "km", "Ada", "Bo"): (
            None,
            None,
        ),
        QUESTION_TEMPLATE.format("Zoë", "Li", 4.5, "km", "Li", 9, "km", 2): (
            None,
            None,
        ),
        f"“{SHORT_QUESTION.upper()}”": (VERBATIM, 2),
        SHORT_QUESTION.rpartition(" ")[0]: (None, None),
        "valley " + generate_text(2, 300): (None, None),
        "yes": (None, None),
    }
    items = [
        (1, SAMPLE_QUESTION),
        (1, SAMPLE_QUESTION),
        (5, SAMPLE_QUESTION),
        (2, SHORT_QUESTION),
        (3, "Yes."),
        (4, None),
    ]
    assert matches(spark, cases, items) == list(cases.values())


def test_multiword_name_or_number_fills_one_slot(spark):
    def build_question(first_person, second_person, traveller=None):
        values = (
            first_person,
            "twenty-five",
            "km",
            second_person,
            "two hundred",
            "km",
            traveller or first_person,
            second_person,
        )
        return QUESTION_TEMPLATE.format(*values)

    cases = {
        build_question("Mary Ann", "Sean O'Neil"): (REPARAMETERISED, 1),
        "Yesterday " + build_question("Zoë", "Li"): (REPARAMETERISED, 1),
        build_question("Mary Ann", "Li", traveller="Mary Lou"): (None, None),
    }
    assert matches(spark, cases, [(1, SAMPLE_QUESTION)]) == list(cases.values())
    assert matches(
        spark, [SAMPLE_QUESTION], [(1, build_question("Mary Ann", "Li"))]
    ) == [(REPARAMETERISED, 1)]


def test_short_item_matches_only_as_standalone_segment(spark):
    item = "What is the capital of Australia?"
    cases = {
        item: (VERBATIM, 1),
        f"{generate_text(1, 50)}. {item.upper()} {generate_text(2, 50)}": (VERBATIM, 1),
        f"{generate_text(1, 50)}\n- {item[:-1]}\n{generate_text(2, 50)}": (VERBATIM, 1),
        f"Question: {item} Answer: Canberra": (VERBATIM, 1),
        "What is the capital of Australia known for?": (None, None),
        "What is the capital of Peru?": (None, None),
        "Quiz. Round 2.5!": (VERBATIM, 2),
        "We lost round 2.5": (None, None),
    }
    assert matches(spark, cases, [(1, item), (2, "Round 2.5")]) == list(cases.values())


def test_item_with_multiword_names_still_matches_by_template(spark):
    item = "Did Mary Ann sell more apples than Sean Smith?"
    variant = f"{generate_text(1, 30)} did Zoë sell more apples than Li {generate_text(2, 30)}"
    assert matches(spark, [variant], [(1, item)]) == [(REPARAMETERISED, 1)]


def test_counts_all_items_sharing_a_passage_or_template(spark):
    passage = generate_text(1, 15)
    items = [
        (item_id, SAMPLE_QUESTION.replace("12", f"{item_id}00"))
        for item_id in range(1, 5)
    ]
    items += [
        (item_id, f"{generate_text(item_id, item_id)} {passage}")
        for item_id in range(5, 8)
    ]
    # Item 8 shares a template prefix with items 1-4 but repeats its names in reverse order.
    items += [(8, QUESTION_TEMPLATE.format("Ada", 1, "km", "Bo", 2, "km", "Bo", "Ada"))]
    variant = QUESTION_TEMPLATE.format("Zoë", 4, "km", "Li", 9, "km", "Zoë", "Li")
    docs = table(spark, enumerate([variant, passage, f"{variant} {passage}"]))
    flagged = (
        flag_contamination(docs, table(spark, items * 2, ITEMS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_id, row.n_items) for row in flagged] == [(1, 4), (5, 3), (1, 7)]


def test_slots_end_at_punctuation_and_document_boundaries():
    slotted = tokenise([b"Mary Ann, Jean-Luc", b"", b"Tom paid two dozen"]).slotted()
    assert slotted.kinds.tolist() == [NAME, NAME, NAME, WORD, NUMBER]
    assert slotted.offsets.tolist() == [0, 2, 2, 5]


def test_sample_corpus_matches_brute_force_ngram_search(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items, docs = (
        read_table(spark, sample_dir, name).collect()
        for name in ("benchmark", "documents")
    )
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    flagged = (
        queries.benchmark_leaks(spark, sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert dict(flagged) == {
        row.doc_id: bool(extract_ngrams(row.text) & benchmark_ngrams) for row in docs
    }
    assert any(row.contaminated for row in flagged)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, SAMPLE_QUESTION, 0),
        (1, SAMPLE_QUESTION, 1),
        (1, SAMPLE_QUESTION, 2),
        (1, "other", 3),
        (2, None, 4),
        (3, "", 5),
    ]
    docs = table(spark, rows, "doc_id long, text string, version int").selectExpr(
        "*", "7 AS match"
    )
    flagged = flag_contamination(
        docs, table(spark, [(None, SAMPLE_QUESTION)], ITEMS_SCHEMA)
    ).orderBy("version")
    assert [row.n_items for row in flagged.collect()] == [1, 1, 1, 0, 0, 0]


def test_empty_inputs_return_no_matches(spark):
    assert matches(spark, [SAMPLE_QUESTION], []) == [(None, None)]
    assert matches(spark, [], [(1, SAMPLE_QUESTION)]) == []
