"""Convert conversations into training examples, one per assistant reply.

An example holds all turns up to that reply, each as ``<|im_start|>role\\ntext<|im_end|>\\n``, and
only the reply's text is trainable. Within a text, ``<|``, ``<\\|`` and so on are escaped by adding
a backslash before the pipe. The escaping is reversible and prevents special token injection.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.session import shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

# Output size is quadratic in conversation length, so long conversations are split across tasks.
EXAMPLES_PER_TASK = 16


def escape(text: Column) -> Column:
    """Escape every sequence in a text that could start a special token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def build_chat_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant row from ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has its ``conv_id``, its ``n_turns``, the formatted ``text``, the loss mask as
    ``loss_start`` (zero-based) and ``loss_length`` in code points, and ``is_whole`` if it holds the
    entire conversation. ``is_long`` marks conversations whose examples are split across tasks.
    With ``keep_unanswered``, a conversation that does not end with a reply gets one more example,
    with all of its turns and an empty mask, so that no turn is lost.

    Null roles and texts become empty strings. Rows are sorted by turn (nulls last), role and text,
    and duplicates are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces no examples. Text is never truncated, so a
    conversation must fit in a single row, which its last example needs anyway.
    """
    conversations = _collect_conversations(turns)
    positions = F.sequence(F.lit(1), F.size("turns"))

    def is_example_end(position: Column) -> Column:
        is_reply = F.element_at("turns", position).role == ASSISTANT
        return is_reply | (F.lit(keep_unanswered) & (position == F.size("turns")))

    with_ends = conversations.withColumns({"ends": F.filter(positions, is_example_end)})
    with_ends = with_ends.withColumn("all_turns", F.size("turns"))
    is_long = F.size("ends") > EXAMPLES_PER_TASK
    short_conversations = with_ends.filter(~is_long).withColumn("is_long", F.lit(False))
    long_conversations = _split_long_conversations(
        with_ends.filter(is_long)
    ).withColumn("is_long", F.lit(True))
    return _render_examples(short_conversations.unionByName(long_conversations))


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        text = unescape(F.substr(turn, F.length(header) + 2))
        return F.struct(role.alias("role"), text.alias("text"))

    segments = F.split(formatted_text, re.escape(TURN_END))
    return F.transform(F.filter(segments, lambda segment: segment != ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substr("text", F.col("loss_start") + 1, "loss_length"))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation digests by parsing examples built with ``keep_unanswered``.

    ``turns_sha256`` hashes each role and text, each followed by a newline. ``loss_sha256`` hashes
    the trainable texts in order. They verify that formatting is lossless and masks match replies.
    """
    # The examples of a short conversation are already co-located, so only long ones are shuffled.
    is_long = F.col("is_long")
    return _conversation_digests(examples.filter(~is_long)).union(
        _conversation_digests(examples.filter(is_long))
    )


def _conversation_digests(examples: DataFrame) -> DataFrame:
    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    def hash_texts(texts: Column) -> Column:
        return F.sha2(F.concat_ws("", texts), 256)

    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        F.struct("n_turns", trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("length"),
    )
    turns_digest = F.when(
        F.isnotnull("turns"), hash_texts(F.transform("turns", serialize_turn))
    )
    replies = F.sort_array(F.collect_list("reply")).text
    return parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.array_max(F.collect_list(turns_digest)).alias("turns_sha256"),
        F.sum(F.length("reply.text")).alias("loss_chars"),
        hash_texts(replies).alias("loss_sha256"),
        F.sum("length").alias("formatted_chars"),
    )


def _collect_conversations(turns: DataFrame) -> DataFrame:
    """Collect the rows of each ``conv_id`` into a sorted array of escaped ``turns``."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            F.url_encode(turn.role).alias("role"), escape(turn.text).alias("text")
        )

    return turns.groupBy("conv_id").agg(
        F.transform(sorted_turns, escape_turn).alias("turns")
    )


def _split_long_conversations(conversations: DataFrame) -> DataFrame:
    """Split example ``ends`` into chunks and repartition them, each with the turns it needs."""
    chunk_starts = F.sequence(F.lit(1), F.size("ends"), F.lit(EXAMPLES_PER_TASK))
    chunks = (
        conversations.withColumn("first", F.explode(chunk_starts))
        .withColumn("ends", F.slice("ends", "first", EXAMPLES_PER_TASK))
        .withColumn("turns", F.slice("turns", 1, F.array_max("ends")))
    )
    num_partitions = shuffle_partitions(conversations.sparkSession)
    return chunks.repartition(num_partitions, "conv_id", "first").drop("first")


def _render_examples(conversations: DataFrame) -> DataFrame:
    def format_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(TURN_START), turn.role, F.lit("\n"), turn.text, F.lit(TURN_END)
        )

    last_turn = F.element_at("turns", F.col("n_turns"))
    examples = conversations.withColumn("n_turns", F.explode("ends")).select(
        "conv_id",
        "n_turns",
        F.concat_ws("", F.transform(F.slice("turns", 1, "n_turns"), format_turn)).alias(
            "text"
        ),
        F.when(last_turn.role == ASSISTANT, F.length(last_turn.text))
        .otherwise(0)
        .alias("loss_length"),
        (F.col("n_turns") == F.col("all_turns")).alias("is_whole"),
        "is_long",
    )
    loss_start = (F.length("text") - len(TURN_END) - F.col("loss_length")).alias(
        "loss_start"
    )
    return examples.select(
        "conv_id", "n_turns", "text", loss_start, "loss_length", "is_whole", "is_long"
    )
