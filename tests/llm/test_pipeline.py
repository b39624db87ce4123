"""Tests that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

from collections import Counter

import corpus_pipeline
from cartload.llm.tables import read_table
from cartload.workspace import MaterializedTable
from tests.llm.corpus import table

DOCS_SCHEMA = (
    "doc_id long, text string, source string, n_chars long, score string, kept string"
)


def test_each_stage_removes_its_injected_defects(spark, sample_dir):
    positive_labels = read_table(spark, sample_dir, "labels").filter("quality = 1")
    docs = read_table(spark, sample_dir, "documents").join(positive_labels, "doc_id")
    words = docs.orderBy(docs.n_chars.desc()).first().text.split(" ")
    clean_texts = [
        " ".join(words[start : start + 150]) for start in range(150, 900, 150)
    ]
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    texts = {
        1: clean_texts[0],
        # Deliberately corrupted.
        2: clean_texts[1].upper().replace(" ", "!! "),
        3: clean_texts[0],
        4: clean_texts[0] + " more",
        5: f"{clean_texts[2]}\n{clean_texts[0][:400]}",
        6: f"{clean_texts[3]} {benchmark_text}",
        7: clean_texts[0][100:500],
        None: clean_texts[4],
    }
    rows = [
        (doc_id, text, None, len(text), "mine", "too") for doc_id, text in texts.items()
    ]
    docs = input_docs = table(spark, [*rows, rows[0]], DOCS_SCHEMA)

    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = MaterializedTable(stage(spark, docs, sample_dir)).rows
        assert docs.dtypes == input_docs.dtypes
        retained_ids_by_stage.append({row.doc_id for row in docs.collect()} - {None})
    assert retained_ids_by_stage == [
        {1, 3, 4, 5, 6, 7},
        {1, 5, 6, 7},
        {1, 5, 6},
        {1, 5},
    ]
    trimmed_row = (
        5,
        f"{clean_texts[2]}\n",
        None,
        len(clean_texts[2]) + 1,
        "mine",
        "too",
    )
    assert Counter(map(tuple, docs.collect())) == Counter(
        [rows[0], rows[0], rows[-1], trimmed_row]
    )


def test_each_stage_handles_empty_input_and_all_null_rows(spark, sample_dir):
    null_row = (None,) * 6
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, [], DOCS_SCHEMA), sample_dir).collect() == []
        actual = stage(
            spark, table(spark, [null_row], DOCS_SCHEMA), sample_dir
        ).collect()
        assert actual == ([] if name == "mixing" else [null_row])


def test_pipeline_outputs_deduplicated_and_decontaminated_mix(spark, sample_dir):
    mix = corpus_pipeline.run(spark, sample_dir)
    assert mix.columns == [*read_table(spark, sample_dir, "documents").columns, "copy"]
    rows = mix.collect()
    items = [item.text for item in read_table(spark, sample_dir, "benchmark").collect()]
    long_texts = [row.text for row in rows if row.copy == 0 and row.n_chars >= 100]
    assert len(long_texts) == len(set(long_texts)) > 400
    assert {row.copy for row in rows} == {0, 1}
    assert not any(item in row.text for row in rows for item in items)
