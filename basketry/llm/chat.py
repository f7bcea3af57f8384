"""Training examples from conversations, one for each assistant reply.

A turn is written as ``[INST]role[/INST]text</s>``.  Where a role or text
holds one of these control strings or a backslash, a backslash is put into
it, so a reader can always tell markers from content and restore the text.

Every assistant turn becomes an example of its own: all earlier turns are its
context and only the reply is trainable.  A conversation that ends with other
turns gets one more example that holds all turns and nothing to train on, so
that no turn is lost.  The output of a conversation grows with the square of
its turns, as each example carries its whole context.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import whole_text

ROLE_START, TEXT_START, TURN_END = "[INST]", "[/INST]", "</s>"
CONTROL = (ROLE_START, TEXT_START, TURN_END)


def escape(text: Column) -> Column:
    """Text without control strings, restored by :func:`unescape`."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda out, mark: F.replace(out, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}")), CONTROL, doubled)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row for each example: ``conv_id, example, text, loss_start, loss_length``.

    ``example`` counts from 0 within the conversation.  The trainable part of
    ``text`` begins after ``loss_start`` characters and is ``loss_length``
    characters long (0 if nothing is trainable).  Turns are ordered by
    ``turn``, then by role and text; a null turn comes first, a repeated row
    is a turn of its own, a null role or text is empty, and the rows without a
    ``conv_id`` form one conversation.  Other columns are ignored.
    """
    turn = F.struct(F.col("turn"), whole_text("role").alias("role"), whole_text("text").alias("text"))
    head = lambda t: F.concat(F.lit(ROLE_START), escape(t["role"]), F.lit(TEXT_START))
    piece = lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"), head(t).alias("head"), escape(t["text"]).alias("body")
    )
    whole = lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))
    written = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", piece).alias("pieces")
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.size("pieces")),
        lambda i: F.element_at("pieces", i)["reply"] | (i == F.size("pieces")),
    )
    last = F.element_at("pieces", F.col("end"))
    context = F.array_join(F.transform(F.slice("pieces", F.lit(1), F.col("end") - 1), whole), "")
    return (
        written.select("conv_id", "pieces", F.posexplode(ends).alias("example", "end"))
        .select("conv_id", "example", last.alias("last"), context.alias("context"))
        .select(
            "conv_id",
            "example",
            F.concat("context", whole(F.col("last"))).alias("text"),
            (F.length("context") + F.length("last.head")).alias("loss_start"),
            F.when(F.col("last.reply"), F.length("last.body")).otherwise(0).alias("loss_length"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of a written example, as an array of ``role, text``."""
    turns = F.split(text, TURN_END)
    parts = lambda t: F.split(F.substring(t, len(ROLE_START) + 1, 2**31 - 1), r"\[/INST\]", 2)
    return F.transform(
        F.slice(turns, F.lit(1), F.size(turns) - 1),
        lambda t: F.struct(unescape(parts(t)[0]).alias("role"), unescape(parts(t)[1]).alias("text")),
    )


def example_digest(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    Columns: ``conv_id, n_turns, turns_sha256`` (of each role, line break,
    text, line break), ``loss_chars, loss_sha256`` (of all trainable text,
    restored and joined in order) and ``formatted_chars`` over all examples.
    """
    trainable = unescape(F.expr("substring(text, loss_start + 1, loss_length)"))
    per_conversation = examples.groupBy("conv_id").agg(
        read_turns(F.max_by("text", "example")).alias("turns"),
        F.sort_array(F.collect_list(F.struct("example", trainable.alias("text")))).alias("losses"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    loss = F.array_join("losses.text", "")
    return per_conversation.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
