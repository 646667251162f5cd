"""Conversations rebuilt from their event logs and formatted for chat training.

A chat service logs what happens to a message, not the message: its text arrives
in deltas, is edited later, or is thrown away and generated anew.  Events are
folded into final messages, message by message, so only the turns themselves are
ever gathered for a conversation.  The formatted text marks turns with control
strings.  Where a message holds the like, one backslash more is put between its
``<`` and ``|``, which can be undone without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
TURN, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that was given to :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of each conversation.

    ``events`` has ``conv_id``, ``message`` (its number or any type that sorts; messages
    follow in its order), ``seq`` (the order of events, which may run through the
    conversation), ``kind``, ``role`` and ``text``.  Of events with one ``seq``, deltas come
    first, then the smaller text.  A ``delta`` adds its text to the message, an ``edit`` or a
    ``regenerate`` puts its own text in place of all before; other kinds are
    ignored, as a delta of no text.  The role is the last one given, or empty.
    Null texts are empty; events alike in every column each count.
    """
    events = events.select(
        "conv_id",
        "message",
        F.struct(
            "seq",
            F.col("kind").isin(EDIT, REGENERATE).alias("anew"),
            F.when(F.col("kind").isin(DELTA, EDIT, REGENERATE), F.coalesce("text", F.lit(""))).otherwise("").alias("text"),
            "role",
        ).alias("event"),
    )
    steps = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list("event")).alias("steps"))
    anew = F.array_max(F.transform("steps", lambda step, i: F.when(step["anew"], i + 1).otherwise(1)))
    roles = F.filter(F.col("steps.role"), lambda role: role.isNotNull())
    return steps.withColumn("from", anew).select(
        "conv_id",
        "message",
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.slice(F.col("steps.text"), F.col("from"), F.size("steps")), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, its text ``formatted`` and the ``segments`` it is made of.

    Segments are in order and each says whether a model is to learn it (``loss``):
    the texts of the assistant are, all else is not.
    """
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("turns"))

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE))
        opening = F.concat(F.lit(TURN), role, F.lit("\n"))
        return F.array(
            segment(opening, F.lit(False)),
            segment(escape(turn["text"]), turn["role"] == LEARNT_ROLE),
            segment(F.lit(f"{END}\n"), F.lit(False)),
        )

    parts = turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return parts.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (``role`` and ``text``) that a formatted conversation holds."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(f"{END}\n"))
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    return F.transform(F.slice(F.split(formatted, r"<\|im_start\|>", -1), 2, F.length(formatted)), turn)


def read_learnt(segments: Column) -> Column:
    """All text that the loss mask covers, as the messages had it."""
    learnt = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learnt, lambda s: unescape(s["text"])), "")
