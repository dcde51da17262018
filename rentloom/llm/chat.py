"""Expand conversations into training examples: one per assistant turn, with all preceding turns as context.

A turn is serialized as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Every control
token starts with ``<|``. Text is escaped by inserting a backslash between those two characters, or one more if
backslashes are already there, which prevents turn injection and is reversible. Roles are URL-encoded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
EXAMPLES_PER_TASK = 16


def escape_control_tokens(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape_control_tokens(text: Column) -> Column:
    """Restore the original text. Inverse of ``escape_control_tokens``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def expand_conversations(
    turns_df: DataFrame, keep_unanswered: bool = True
) -> DataFrame:
    """Return one row per example: ``conv_id``, ``n_turns``, ``text``, ``loss_start``, ``loss_length`` and ``is_last``.

    An example is the first ``n_turns`` turns of a conversation, ending with an assistant turn. The loss mask
    covers only that reply, as a zero-based range of code points in ``text``. With ``keep_unanswered``, a
    conversation that does not end with a reply is also emitted in full with an empty mask, so no turn is lost.
    ``is_last`` flags the example that contains the full conversation.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Null roles and texts are treated as
    empty, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` are dropped. Other columns
    are ignored, and empty input returns no rows. A conversation must fit in one row, since its last example
    does. Output size is quadratic in conversation length, so long conversations are split across tasks.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    valid_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role, text
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    formatted_df = valid_df.withColumn(
        "body", escape_control_tokens(F.col("text"))
    ).withColumn(
        "written",
        F.concat(
            F.lit(TURN_START),
            F.url_encode("role"),
            F.lit("\n"),
            "body",
            F.lit(TURN_END),
        ),
    )
    turn_boundary = F.struct(
        F.row_number().over(turn_window).cast("bigint").alias("n_turns"),
        F.sum(F.length("written"))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("end"),
        F.when(F.col("role") == TRAINED_ROLE, F.length("body"))
        .otherwise(0)
        .cast("bigint")
        .alias("loss_length"),
        F.lead("conv_id").over(turn_window).isNull().alias("is_last"),
    )
    is_example_end = (F.col("role") == TRAINED_ROLE) | (
        F.col("cut.is_last") & F.lit(keep_unanswered)
    )
    ordered_turns = F.sort_array(F.collect_list(F.struct("cut.n_turns", "written")))[
        "written"
    ]
    conversations_df = (
        formatted_df.withColumn("cut", turn_boundary)
        .groupBy("conv_id")
        .agg(
            F.array_join(ordered_turns, "").alias("transcript"),
            F.sort_array(F.collect_list(F.when(is_example_end, F.col("cut")))).alias(
                "cuts"
            ),
        )
    )
    batches_df = (
        conversations_df.filter("size(cuts) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, size(cuts), {EXAMPLES_PER_TASK})) AS first"
        )
        .withColumn("cuts", F.slice("cuts", F.col("first"), EXAMPLES_PER_TASK))
        .withColumn("transcript", F.expr("left(transcript, element_at(cuts, -1).end)"))
        .repartition("conv_id", "first")
    )
    return batches_df.selectExpr("conv_id", "transcript", "inline(cuts)").selectExpr(
        "conv_id",
        "n_turns",
        "left(transcript, end) AS text",
        f"end - {len(TURN_END)} - loss_length AS loss_start",
        "loss_length",
        "is_last",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of structs with ``role`` and ``text`` fields."""

    def parse_turn(formatted_turn: Column) -> Column:
        role_and_body = F.split(
            F.substr(formatted_turn, F.lit(len(TURN_START) + 1)), "\n", 2
        )
        return F.struct(
            F.url_decode(role_and_body[0]).alias("role"),
            unescape_control_tokens(role_and_body[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape_control_tokens(
        F.expr("substring(text, loss_start + 1, loss_length)")
    )
