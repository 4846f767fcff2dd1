"""Chat formatting with Spark expressions only.

A conversation becomes one string.  Adjacent turns of one role share a header::

    <|start|>user<|text|>first text<|next|>second text<|end|>
    <|start|>assistant<|text|>answer<|end|>

All control strings begin with ``<|``.  In roles and texts, a backslash is put between ``<`` and
``|``, and one more where there are some already, so that no text can pass for a control string
and every text can be read back exactly.

The string comes as segments, each marked with whether a model is trained to write it: the
assistant's texts are, everything else is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>\n"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text with nothing in it that looks like a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _split(text: Column, control: str) -> Column:
    return F.split(text, control.replace("|", r"\|"), -1)


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, segments (text, trained) and formatted, the segments' texts in one string.

    ``turns`` has conv_id, turn, role and text.  Turns are in the order of their number, unnumbered ones first; those
    with the same number are in the order of role and text, and repeated rows count each time.  A null role or text
    is an empty one.  A conversation is one string, so its turns have to fit into a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column, k: Column) -> Column:
        role = t["role"]
        before = F.when(k > 0, F.get("turns", k - 1)["role"])
        after = F.get("turns", k + 1)["role"]
        opening = F.when(before.eqNullSafe(role), F.lit(NEXT)).otherwise(F.concat(F.lit(START), escaped(role), F.lit(TEXT)))
        closing = F.when(after.eqNullSafe(role), F.lit("")).otherwise(F.lit(END))

        def segment(text: Column, trained: Column) -> Column:
            return F.struct(text.alias("text"), trained.alias("trained"))

        return F.array(
            segment(opening, F.lit(False)), segment(escaped(t["text"]), role == TRAINED_ROLE), segment(closing, F.lit(False))
        )

    return ordered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )


def turns_of(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""

    def block_turns(block: Column) -> Column:
        head = _split(block, TEXT)
        role = unescaped(F.substring(head[0], len(START) + 1, 2**31 - 1))
        return F.transform(_split(head[1], NEXT), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(F.filter(_split(text, END), lambda b: b != ""), block_turns))


def trained_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")


def digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, in short: number and digest of its turns, length and
    digest of the text under the loss mask, and the formatted length."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted(turns)
        .select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.encode(told, "UTF-8"), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2(F.encode("trained", "UTF-8"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
