"""Rendering logged conversations for training, without logs that a longer log contains.

Chat services log a conversation again after each turn, so most logs are the beginning of a longer one. A hash
over the first turns tells which: a log whose whole hash equals the hash of another's first turns is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_BLOCK = 256


def _turns(chats: DataFrame) -> DataFrame:
    """Distinct turns, numbered from 0 in each conversation by turn number, role and text.

    Numbering goes by blocks of turn numbers, so that a conversation with very many turns isn't sorted in one task.
    """
    t = chats.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    t = t.withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_PER_BLOCK))
    before = t.groupBy("conv_id", "block").agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(Window.partitionBy("conv_id").orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).drop("n")
    own = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text"))
    return t.withColumn("own", own).join(before, ["conv_id", "block"]).select(
        "conv_id", "block", "role", "text", (F.col("before") + F.col("own") - 1).alias("at"))


def _turn_hashes() -> list[Column]:
    """Two hashes of a turn and its place; combined by xor they make a hash of about 128 bits."""
    parts = [F.col("at"), F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"h{seed}") for seed in (1, 2)]


def maximal_conversations(chats: DataFrame) -> DataFrame:
    """The turns (conv_id, block, role, text, at) of conversations that no other one contains from its start.

    Of equal conversations the one with the smallest id stays. Repeated rows count once; rows without
    conversation id are left out, since their turns belong to nothing.
    """
    turns = _turns(chats)
    hashed = turns.select("conv_id", "block", "at", *_turn_hashes())
    whole = hashed.groupBy("conv_id").agg(F.count("*").alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    distinct = whole.groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))

    # Hashes of the first turns: running ones inside each block, on top of the blocks before it.
    blocks = hashed.groupBy("conv_id", "block").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(b).over(earlier), F.lit(0)).alias(b) for b in ("b1", "b2")))
    inside = Window.partitionBy("conv_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    starts = (hashed.join(distinct.select("conv_id", "n"), "conv_id")
              .withColumns({"p1": F.bit_xor("h1").over(inside), "p2": F.bit_xor("h2").over(inside)})
              .join(blocks, ["conv_id", "block"])
              .where("at + 1 < n")  # the whole isn't the start of a longer one
              .select((F.col("at") + 1).alias("n"), F.col("p1").bitwiseXOR(F.col("b1")).alias("h1"),
                      F.col("p2").bitwiseXOR(F.col("b2")).alias("h2")).distinct())
    kept = distinct.join(starts, ["n", "h1", "h2"], "left_anti").select("conv_id")
    return turns.join(kept, "conv_id")


def format_chats(chats: DataFrame) -> DataFrame:
    """Renders maximal conversations: (conv_id, part, n_turns, text).

    A turn reads ``<|role|>``, its text and ``<|end|>`` on lines of their own; a null role reads ``user``, a null
    text is empty. Conversations with turn numbers of 256 and more come in several parts, numbered in order.
    """
    turn = F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n"))
    rows = F.array_sort(F.collect_list(F.struct("at", turn.alias("turn"))))
    return (maximal_conversations(chats).groupBy("conv_id", F.col("block").alias("part"))
            .agg(F.count("*").alias("n_turns"), F.array_join(F.transform(rows, lambda x: x["turn"]), "").alias("text")))
