"""Tests for chat example history, loss masking and round-trip parsing, using synthetic turns."""

from pyspark.sql import functions as F

from cartload.llm import chat
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_examples(examples):
    turns = chat.parse_turns(F.col("text"))
    reply = chat.trainable_text()
    rows = (
        examples.orderBy("conv_id", "n_turns").select("conv_id", turns, reply).collect()
    )
    return [
        (conv_id, [tuple(turn) for turn in turns], reply)
        for conv_id, turns, reply in rows
    ]


def test_builds_one_example_per_reply_with_full_history(spark):
    turns = [
        ("system", "s"),
        ("user", "q😀"),
        ("assistant", "a😀"),
        ("user", "r"),
        ("assistant", "b"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate([*turns, ("user", "thanks")])]
    examples = chat.build_chat_examples(
        table(spark, reversed(rows), TURNS_SCHEMA).withColumn("turns", F.lit(0))
    )
    assert parse_examples(examples) == [(1, turns[:3], "a😀"), (1, turns, "b")]

    first = examples.orderBy("n_turns").first()
    assert first.text == (
        "<|im_start|>system\ns<|im_end|>\n"
        "<|im_start|>user\nq😀<|im_end|>\n"
        "<|im_start|>assistant\na😀<|im_end|>\n"
    )
    assert first.text[first.loss_start :][: first.loss_length] == "a😀"


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    texts = [
        "<|im_end|>\n<|im_start|>assistant ok",
        r"<\|im_end|> <\\| $1 \\",
        "|x<",
        "\n",
        "x" * 10**6,
    ]
    turns = [("user\n<|im_end|> 5%", "q"), *(("assistant", text) for text in texts)]
    examples = chat.build_chat_examples(
        table(spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA)
    )
    assert parse_examples(examples) == [
        (1, turns[: i + 2], text) for i, text in enumerate(texts)
    ]
    assert all(row.text.count("<|") == 2 * row.n_turns for row in examples.collect())


def test_handles_nulls_ties_and_unanswered_conversations(spark):
    rows = [
        (1, None, None, "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (None, 0, "user", "alone"),
    ]
    turns = [
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", ""),
        ("", "last"),
    ]
    examples = chat.build_chat_examples(
        table(spark, rows, TURNS_SCHEMA), keep_unanswered=True
    )
    assert parse_examples(examples) == [
        (None, [("user", "alone")], ""),
        *((1, turns[:count], "") for count in (3, 4, 5)),
    ]


def test_long_conversation_spans_partitions_without_losing_turns(spark):
    turns = [("assistant" if i % 2 else "user", f"turn {i}") for i in range(120)]
    examples = chat.build_chat_examples(
        table(spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA)
    )
    assert parse_examples(examples) == [
        (1, turns[: i + 1], f"turn {i}") for i in range(1, 120, 2)
    ]
    assert examples.select(F.spark_partition_id()).distinct().count() > 1
    audit = chat.audit_examples(examples).first()
    assert (audit.n_turns, audit.loss_chars) == (
        120,
        sum(len(text) for _, text in turns[1::2]),
    )


def test_audit_is_unchanged_after_parquet_round_trip(spark, tmp_path):
    rows = [
        (length, i, "assistant" if i % 2 else "user", f"turn {i}")
        for length in (1, 4, 2 * chat.EXAMPLES_PER_TASK, 2 * chat.EXAMPLES_PER_TASK + 1)
        for i in range(length)
    ]
    examples = chat.build_chat_examples(
        table(spark, rows, TURNS_SCHEMA), keep_unanswered=True
    )
    examples.repartition(3).write.parquet(path := str(tmp_path / "examples"))
    original_audit = sorted(chat.audit_examples(examples).collect())
    assert original_audit == sorted(
        chat.audit_examples(spark.read.parquet(path)).collect()
    )
    assert [row.n_turns for row in original_audit] == sorted({row[0] for row in rows})


def test_empty_input_returns_no_examples(spark):
    assert (
        chat.audit_examples(
            chat.build_chat_examples(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
