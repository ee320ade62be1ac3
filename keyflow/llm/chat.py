"""Chat formatting: one training example for every assistant turn.

An example holds all turns up to its assistant turn; only that reply is trained on. Turns are
written as ``<role>``, the text and ``</turn>``, each on its line; in roles and texts the
characters ``\\``, ``<`` and ``>`` are escaped, so no text can pass for markup and everything
can be read back. Turns after the last reply form an example without a trained part.

Turns are ordered by ``turn``, then role and text; repeated rows count as turns. Null roles
and texts are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
_ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]


def escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_replies(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``example`` (place of its last turn, from 1), ``text``, ``loss_start`` and
    ``loss_length`` (the trained part of ``text`` in characters; length 0 if there is none)."""
    def clean(name: str) -> Column:
        return escape(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)

    turns = (conversations.select("conv_id", "turn", clean("role"), clean("text"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i:
                    (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    last = F.element_at("turns", F.col("example"))
    trained = last["role"] == "assistant"
    written = F.transform(F.slice("turns", F.lit(1), F.col("example")), lambda t:
                          F.concat(F.lit("<"), t["role"], F.lit(">\n"), t["text"], F.lit(END)))
    length = F.when(trained, F.length(last["text"])).otherwise(0)
    return (turns.select("conv_id", "turns", F.explode(ends).alias("example"))
            .select("conv_id", "example", F.array_join(written, "").alias("text"), length.alias("loss_length"))
            .select("conv_id", "example", "text", (F.length("text") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length"))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, its ``turns`` (role and text) and ``replies`` (trained texts in order),
    read from the formatted examples, and ``formatted_chars``, the length of these."""
    reply = F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))
    whole = (examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).cast("long").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.when(F.col("loss_length") > 0, F.struct("example", unescape(reply).alias("text"))))).alias("replies")))
    parts = F.slice(F.split("text", END), F.lit(1), F.size(F.split("text", END)) - 1)
    turns = F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, 2, 2**31 - 1), ">\n", 1)).alias("role"),
        unescape(F.substring_index(p, ">\n", -1)).alias("text")))
    return whole.select("conv_id", turns.alias("turns"), F.transform("replies", lambda r: r["text"]).alias("replies"), "formatted_chars")
