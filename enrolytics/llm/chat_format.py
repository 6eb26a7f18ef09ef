"""Conversations as training text, with a mask of the assistant's words.

A message is ``<|start|>role<|message|>text<|end|>``. Adjacent turns of one
role share a message, with ``<|next|>`` between their texts. Every control
string begins with ``<|``; inside roles and texts a backslash is put between
these two characters (one more where some stand there already), so no text can
act as a control string and taking one backslash away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split(text: Column, control: str) -> Column:
    return F.split(text, control.replace("|", r"\|"), -1)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` text and its ``segments``.

    ``segments`` are the consecutive parts of ``formatted`` with ``loss`` true
    for the texts of ``trained_role``. Turns are ordered by ``turn``; ties by
    role, then text, and a NULL turn comes first. Repeated rows are repeated
    turns. A NULL role or text is empty. A conversation becomes one value, so
    it has to fit in a task; an empty table gives an empty result.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    all_turns, last = F.col("turns"), F.size("turns") - 1

    def segments(t: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get(all_turns, i - 1)["role"] != t["role"])
        closes = (i == last) | (F.get(all_turns, i + 1)["role"] != t["role"])
        before = F.when(opens, F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE)))
        after = F.when(closes, F.lit(END)).otherwise("")
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(before.otherwise(NEXT), F.lit(False)),
                       part(escape(t["text"]), t["role"] == trained_role),
                       part(after, F.lit(False)))

    marked = ordered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return marked.select("conv_id", F.array_join("segments.text", "").alias("formatted"),
                         "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of role and text."""

    def message_turns(message: Column) -> Column:
        halves = _split(message, MESSAGE)
        role = unescape(F.substring(F.get(halves, F.lit(0)), len(START) + 1, 2**31 - 1))
        return F.transform(_split(F.get(halves, F.lit(1)), NEXT),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    messages = F.filter(_split(formatted, END), lambda message: message != "")
    return F.flatten(F.transform(messages, message_turns))


def trained_texts(segments: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"]))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Check figures read back from every formatted conversation: its turns,
    the text under the loss mask and the length of the whole."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(trained_texts(F.col("segments")), "").alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
