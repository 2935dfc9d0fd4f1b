"""Chat formatting: conversations as marked-up training texts with a loss mask.

A formatted conversation is a run of blocks, one for each stretch of turns by the same role::

    <|im_start|>ROLE
    TEXT<|im_next|>TEXT<|im_end|>

Texts cannot forge markers: wherever a text has ``<``, any number of backslashes and ``|``, one
backslash is added, and reading back removes it. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, NEWLINE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|newline|>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``, reversible by :func:`unescape`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``loss``: whether a model
    learns to write it. That holds for the texts of ``learned_role`` and for no marker.

    Turns are ordered by ``turn``, equal ones by role and text; nulls come first. A null role or
    text counts as empty, repeated rows are repeated turns, and rows without a conversation id
    form one conversation with a null id. Other columns are ignored. A conversation is one
    output value, so it must fit a row.
    """
    said = turns.select(
        F.col(conversation).alias("id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("said"),
    )
    ordered = said.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def pieces(this: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        after = F.get("turns", i + 1)["role"]
        name = F.replace(escape(this["role"]), F.lit("\n"), F.lit(NEWLINE))
        opening = F.when(before == this["role"], F.lit(NEXT)).otherwise(
            F.concat(F.lit(START), name, F.lit("\n"))
        )
        closing = F.when(after == this["role"], F.lit("")).otherwise(F.lit(END))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(
                escape(this["text"]).alias("text"), (this["role"] == learned_role).alias("loss")
            ),
            F.struct(closing.alias("text"), F.lit(False).alias("loss")),
        )

    segments = ordered.select(
        F.col("id"),
        F.filter(F.flatten(F.transform("turns", pieces)), lambda s: s["text"] != "").alias(
            "segments"
        ),
    )
    return segments.select(
        F.col("id").alias(conversation),
        F.array_join("segments.text", "").alias("formatted"),
        "segments",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text) in order."""

    def turns_of(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(NEWLINE), F.lit("\n")))
        body = F.substr(block, F.length(head) + 2)
        return F.transform(
            F.split(body, r"<\|im_next\|>"),
            lambda t: F.struct(role.alias("role"), unescape(t).alias("text")),
        )

    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns_of))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said, with nothing between."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Sizes and checksums of formatted conversations, all read back from the output.

    Comparing them with the same figures of the raw turns shows whether formatting lost or
    changed anything.
    """
    back = formatted.select(
        conversation,
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
