"""Format conversations for training, and read the formatted text back.

A conversation is written as blocks, one for each run of turns of the same role:

    <|role|>user<|text|>first turn<|next|>second turn<|end|>

Within a text or role, ``<`` followed by any number of ``~`` and a ``|`` gets one more ``~``.
So no text holds a control string, and taking one ``~`` away restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<$1~|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)~\|", r"<$1|")


def _block(turns: Column) -> Column:
    """A run of turns of one role as text."""
    texts = F.array_join(F.transform(turns, lambda t: escape(t["text"])), NEXT)
    return F.concat(F.lit(ROLE), escape(turns[0]["role"]), F.lit(TEXT), texts, F.lit(END))


def format_chats(turns: DataFrame) -> DataFrame:
    """Write each conversation as one text.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are sorted by number, null first, and ties by role and text.  Repeated rows stay.  A null
    role or text counts as empty.  Returns ``conv_id`` (null is a conversation too), ``formatted``
    and ``loss_spans``: the start (from 1) and length in ``formatted`` of each assistant text.
    """
    cleaned = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("at"))
    ordered = cleaned.groupBy("conv_id").agg(F.array_sort(F.collect_list("at")).alias("turns"))

    index = F.sequence(F.lit(0), F.size("turns") - 1)
    begins = F.filter(index, lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    runs = F.transform("begins", lambda start, at: F.slice(
        "turns", start + 1, F.coalesce(F.get("begins", at + 1), F.size("turns")) - start))
    merged = (ordered.withColumn("begins", begins).withColumn("runs", runs)
              .select("conv_id", F.array_join(F.transform("runs", _block), "").alias("formatted")))
    return merged.withColumn("loss_spans", loss_spans(F.col("formatted")))


def loss_spans(formatted: Column) -> Column:
    """Start (from 1) and length of each assistant text in a formatted conversation."""
    # Cut after each control string: every part ends with one, and what precedes it is a role or a text.
    parts = F.split(formatted, r"(?<=<\|(?:role|text|next|end)\|>)")
    start = F.struct(F.lit(1).alias("at"), F.lit(False).alias("assistant"),
                     F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        is_role, is_text = part.endswith(TEXT), part.endswith(NEXT) | part.endswith(END)
        size = F.length(part) - F.when(part.endswith(END), len(END)).otherwise(len(NEXT))
        span = F.struct(state["at"].alias("start"), size.alias("length"))
        return F.struct(
            (state["at"] + F.length(part)).alias("at"),
            F.when(is_role, part == "assistant" + TEXT).otherwise(state["assistant"]).alias("assistant"),
            F.when(is_text & state["assistant"], F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, start, step, lambda state: state["spans"])


def read_chats(formatted: DataFrame) -> DataFrame:
    """Turns (``role``, ``text``) and the text under the loss mask, read from formatted conversations."""
    blocks = F.filter(F.split("formatted", r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(block, r"<\|text\|>")
        role = unescape(F.substring(halves[0], len(ROLE) + 1, 2**31 - 1))
        return F.transform(F.split(halves[1], r"<\|next\|>"),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    masked = F.transform("loss_spans", lambda s: unescape(F.col("formatted").substr(s["start"], s["length"])))
    return formatted.select("conv_id", "formatted", F.flatten(F.transform(blocks, turns)).alias("turns"),
                            F.array_join(masked, "").alias("loss_text"))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and sum each up in counts and SHA-256 digests."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
