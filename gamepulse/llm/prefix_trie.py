"""The trie of conversations by their turns, with totals of every subtree.

Conversations that start alike share the nodes of their first turns, so a node stands for a beginning and its members
are the conversations that start with it. The totals tell what caching shared beginnings would save.

A node is known by its depth and its smallest member. Runs of nodes with the same members have one child each; they are
summed up piece by piece first, and tree contraction works on what is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.llm.batches import text_or_empty
from gamepulse.llm.subtree_sums import subtree_sums
from gamepulse.session import work_dir

BLOCK = 1024  # turns, nodes or conversations that one group holds at most


def number_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """Adds ``at``, the place of each turn in its conversation from 0, and ``block``, by which one task sorts.

    Turns go by turn number, null first, and equal numbers by the columns ``ties``. Blocks of turn numbers are numbered
    apart, so that a very long conversation isn't sorted in one task.
    """
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1 << 62)))
    own = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), *ties)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n")).select(
        "conv_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (turns.withColumn("own", F.row_number().over(own) - 1).join(before, ["conv_id", "block"])
            .withColumn("at", F.col("before") + F.col("own")).drop("own", "before"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, start, shorter, size): a hash of each conversation's first ``depth`` turns and of one turn less.

    The hash combines, by xor, two hashes of every turn and its place, so it has about 128 bits. ``size`` is the last
    turn's length in characters.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    t = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.length(text).alias("size"), *(F.xxhash64(F.lit(k), role, text).alias(f"t{k}") for k in (1, 2)))
    t = number_turns(t, "t1", "t2").withColumns({f"h{k}": F.xxhash64(F.lit(k), "at", f"t{k}") for k in (1, 2)})
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = t.groupBy("conv_id", "block").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2")).select(
        "conv_id", "block", *(F.coalesce(F.bit_xor(b).over(earlier), F.lit(0)).alias(b) for b in ("b1", "b2")))
    inside = Window.partitionBy("conv_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumns({"p1": F.bit_xor("h1").over(inside), "p2": F.bit_xor("h2").over(inside)}).join(blocks, ["conv_id", "block"])
    start = [F.col(f"p{k}").bitwiseXOR(F.col(f"b{k}")) for k in (1, 2)]
    return t.select("conv_id", (F.col("at") + 1).alias("depth"), F.struct(*(x.alias(f"h{k}") for k, x in enumerate(start, 1))).alias("start"),
                    F.struct(*(x.bitwiseXOR(F.col(f"h{k}")).alias(f"h{k}") for k, x in enumerate(start, 1))).alias("shorter"), "size")


@dataclass
class PrefixTrie:
    """``nodes`` (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars) and ``ends``
    (conv_id, depth, part, members): which conversations end at a node, in ascending parts of at most 1,024."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Builds the trie of (conv_id, turn, role, text).

    Turns are ordered by turn number, null first; null roles and texts count as empty. Repeated rows are turns of their
    own. Rows without conversation id belong to nothing and are left out. ``conversations`` may name further ids, of
    conversations without turns: they are members of the root only. Without any conversation there is no root.

    ``n_leaves`` counts the childless nodes of a subtree, its top included. ``saved_chars`` adds up, over a subtree,
    the characters of each node's last text times its members but one.
    """
    work_dir(turns.sparkSession)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = ids.where("conv_id is not null").distinct()
    none = F.struct(F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"))
    root = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), none.alias("start"), F.lit(None).cast("struct<h1: long, h2: long>").alias("shorter"),
                      F.lit(0).alias("size"))
    paths = _beginnings(turns).unionByName(root).checkpoint()
    nodes = paths.groupBy("depth", "start").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("shorter").alias("shorter"), F.any_value("size").alias("size"))
    kids = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("shorter").alias("start")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(kids, ["depth", "start"], "left").fillna(0, "n_children").checkpoint()
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("start").alias("shorter"), F.col("conv_id").alias("parent_conv_id"),
                         F.col("n_convs").alias("parent_n_convs"))
    nodes = nodes.join(above, ["depth", "shorter"], "left").withColumn("run", _run("conv_id", "n_convs", F.col("depth"))).checkpoint()

    own = F.col("size") * (F.col("n_convs") - 1)
    top = F.min_by(F.when(F.col("depth") > 0, _run("parent_conv_id", "parent_n_convs", F.col("depth") - 1)), "depth")
    runs = nodes.groupBy(F.col("run").alias("node")).agg(
        top.alias("parent"), F.count_if(F.col("n_children") == 0).alias("n_leaves"), F.sum(own).alias("saved_chars"))
    higher = Window.partitionBy("run").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    sums = subtree_sums(runs, "n_leaves", "saved_chars").withColumnRenamed("node", "run")
    out = (nodes.withColumn("higher", F.coalesce(F.sum(own).over(higher), F.lit(0))).join(sums, "run")
           .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved_chars") - F.col("higher")).alias("saved_chars")))

    last = paths.groupBy("conv_id").agg(F.max_by("start", "depth").alias("start"), F.max("depth").alias("depth"))
    ends = (last.groupBy("depth", "start", F.floor(F.col("conv_id") / BLOCK).alias("part"))
            .agg(F.sort_array(F.collect_list("conv_id")).alias("members"))
            .join(nodes.select("depth", "start", "conv_id"), ["depth", "start"]).select("conv_id", "depth", "part", "members"))
    return PrefixTrie(out, ends)


def _run(conv_id: str, n_convs: str, depth: Column) -> Column:
    """Nodes with the same smallest member and as many members have the same members; runs of them are cut by depth."""
    return F.struct(F.col(conv_id).alias("conv_id"), F.col(n_convs).alias("n_convs"), F.floor(depth / BLOCK).alias("block"))


def ends_digest(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): the SHA-256 of the comma-joined ids of the conversations that end at a node.

    A digest is one sequence, so a node's parts are read by one task, in order and one batch at a time.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha, done = None, None, []
        for rows in batches:
            for conv_id, depth, text in rows.itertuples(index=False):
                if node == (conv_id, depth):
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (conv_id, depth), hashlib.sha256()
                sha.update(text.encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
            done = []
        if node:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    return (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
            .select("conv_id", "depth", F.array_join(F.col("members").cast("array<string>"), ",").alias("text"))
            .mapInPandas(digest, "conv_id long, depth long, ends_sha256 string"))
