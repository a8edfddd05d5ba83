"""Turn logged conversations into chat training texts, with built-in functions only.

A chat log often holds a conversation again and again, each time with a few
turns more. Rolling hashes over the turns identify every beginning of every
conversation; those that begin a longer one are left out, and of equal ones
the smallest ``conv_id`` stays. The rest are rendered as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.session import shared_dir

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
_PREFIX = ["size", "first_hash", "second_hash"]


def _turn_hash(*more: Column) -> Column:
    return F.xxhash64(*more, F.isnull("role"), F.isnull("text"), "role", "text")


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, size, first_hash, second_hash, whole`` for each beginning of
    each conversation; ``whole`` marks the one that is all of it."""
    marks = (turns.where("conv_id is not null")
             .select("conv_id", "turn", _turn_hash().alias("a"), _turn_hash(F.lit(1)).alias("b"))
             .distinct())
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = marks.withColumn("size", F.row_number().over(order))
    return placed.select(
        "conv_id", "size",
        F.bit_xor(F.xxhash64("size", "a")).over(so_far).alias("first_hash"),
        F.bit_xor(F.xxhash64("b", "size")).over(so_far).alias("second_hash"),
        F.lead("size").over(order).isNull().alias("whole"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, size`` of the conversations that begin no longer one."""
    shared_dir(turns.sparkSession)
    prefixes = conversation_prefixes(turns).checkpoint()
    # Equal conversations and equal beginnings are merged first, so a common
    # one is a single row on either side of the join.
    whole = prefixes.where("whole").groupBy(*_PREFIX).agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("not whole").select(*_PREFIX).distinct()
    return whole.join(begun, _PREFIX, "left_anti").select("conv_id", "size")


def rendered_turn() -> Column:
    """One turn in chat markup; markup inside a text is broken up."""
    def plain(name: str) -> Column:
        return F.replace(F.coalesce(name, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))

    return F.concat(F.lit(TURN_START), plain("role"), F.lit("\n"), plain("text"),
                    F.lit(TURN_END + "\n"))


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text`` of every maximal conversation.

    Turns are in order of ``turn`` (nulls first, ties in a fixed order), exact
    repeats of a turn count once, and null roles and texts are empty. Turns
    without a ``conv_id`` belong to no conversation.
    """
    kept = maximal_conversations(turns)
    parts = F.struct("turn", _turn_hash().alias("a"), _turn_hash(F.lit(1)).alias("b"),
                     rendered_turn().alias("text"))
    return (turns.join(kept, "conv_id")
            .groupBy("conv_id").agg(F.array_sort(F.collect_set(parts)).alias("parts"))
            .select("conv_id", F.size("parts").alias("n_turns"),
                    F.array_join("parts.text", "").alias("text")))
