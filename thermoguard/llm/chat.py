"""Formatting logged conversations as training texts, without their earlier snapshots.

Chat logs often hold a conversation many times: each save repeats all turns so far.
Every turn gets a hash of the conversation up to and including it. A conversation
whose last hash occurs inside a longer one, with as many turns, is a snapshot of it
and goes; of equal conversations the smallest id stays. What is left is rendered as
one text each.

Only hashes are compared: texts travel once, for the conversations that stay. First
turns and whole conversations that are very common are folded before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoguard.llm.storage import stored, table

# Marks around each turn; where a text itself holds one, its bar is taken out.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
NO_ROLE = "unknown"


def _turn_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, a, b) once for each distinct turn; a and b hash role and text."""
    words = [F.coalesce("role", F.lit(NO_ROLE)), F.coalesce("text", F.lit(""))]
    return turns.select(
        "conv_id", "turn", "role", F.xxhash64(*words).alias("a"), F.xxhash64(F.lit(1), *words).alias("b")
    ).distinct()


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, length, a, b, last): a row for each turn, hashing all turns up to it.

    Turns go by number, then by role and hash where numbers repeat; missing numbers
    come first. ``last`` marks the whole conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "a", "b")
    numbered = _turn_hashes(turns).withColumns({"length": F.row_number().over(order), "next": F.lead(F.lit(1)).over(order)})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolling = {c: F.bit_xor(F.xxhash64(F.lit(i), "length", "a", "b")).over(so_far) for i, c in enumerate("ab")}
    return numbered.select("conv_id", "length", *[h.alias(c) for c, h in rolling.items()], F.isnull("next").alias("last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, copies) of the conversations that no longer one begins with.

    ``copies`` counts the conversations with the very same turns, itself included.
    """
    prefixes = stored(conversation_prefixes(turns), "chat")
    key = ["length", "a", "b"]
    whole = prefixes.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inner = prefixes.where("NOT last").select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id", "copies")


def _safe(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(OPEN), F.lit(OPEN.replace("|", ""))), F.lit(CLOSE), F.lit(CLOSE.replace("|", "")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies, text) for each maximal conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Each turn
    becomes ``<|im_start|>role``, a new line, its text and ``<|im_end|>``; turns are
    joined by new lines. Repeated rows count once. A missing role reads ``unknown`` and
    a missing text is empty. Turns without a conv_id belong to no conversation and are
    left out. A conversation becomes one row, so it has to fit in one.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    kept = turns.join(maximal_conversations(turns), "conv_id")
    role, text = F.coalesce("role", F.lit(NO_ROLE)), F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(role, text), F.xxhash64(F.lit(1), role, text)]
    turn = F.struct("turn", "role", *[h.alias(c) for h, c in zip(hashes, "ab", strict=True)], text.alias("text"))
    line = F.array_distinct(F.array_sort(F.collect_list(turn)))
    rendered = F.transform(
        "turns",
        lambda t: F.concat(F.lit(OPEN), _safe(F.coalesce(t["role"], F.lit(NO_ROLE))), F.lit("\n"), _safe(t["text"]), F.lit(CLOSE)),
    )
    grouped = kept.groupBy("conv_id").agg(F.first("copies").alias("copies"), line.alias("turns"))
    return grouped.select("conv_id", F.size("turns").alias("n_turns"), "copies", F.array_join(rendered, "\n").alias("text"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged conversations as training texts, each maximal one once."""
    return format_conversations(table(spark, data_dir, "conversations"))
