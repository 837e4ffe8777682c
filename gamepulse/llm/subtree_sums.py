"""Sums over all subtrees of a forest, however deep, by tree contraction.

Leaves are folded into their parents and chains of nodes with one child are thinned out, in turns, until nothing is
left. A round takes a fixed number of joins and removes a share of the nodes, so the rounds grow with the logarithm of
the forest's size, not with its depth. Thinned-out nodes get their sums back in reverse order.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.session import work_dir


def subtree_sums(tree: DataFrame, *values: str) -> DataFrame:
    """(node, values): for each node, the sums of the given long columns over it and all nodes beneath it.

    ``tree`` has one row for each node, with its ``parent``, null at the top of a tree; both can be of any type that
    joins allow. Null values count as zero.

    What is left of the forest keeps this rule: a node's sum is its ``own`` value plus, for each child that is left,
    the child's sum and what the child carries ``up`` for nodes that were taken out between them.
    """
    work_dir(tree.sparkSession)
    zero = F.lit(0).cast("long")
    own, up = {v: f"own {v}" for v in values}, {v: f"up {v}" for v in values}

    def each(make) -> list[Column]:
        return [make(v).alias(own[v]) for v in values]

    kids = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    left = tree.join(kids, "node", "left").select(
        "node", "parent", F.coalesce("kids", zero).alias("kids"), *each(lambda v: F.coalesce(v, zero).cast("long")),
        *(zero.alias(u) for u in up.values())).checkpoint()
    sums, chains = [], []
    for k in count():
        if left.isEmpty():
            break
        # Fold leaves into their parents, added up by parent before they meet it.
        leaves = left.where("kids = 0")
        sums.append(leaves.select("node", *(F.col(own[v]).alias(v) for v in values)))
        folded = (leaves.where("parent is not null").groupBy(F.col("parent").alias("node"))
                  .agg(F.count("*").alias("leaves"), *(F.sum(F.col(own[v]) + F.col(up[v])).alias(v) for v in values)))
        left = left.where("kids > 0").join(folded, "node", "left").select(
            "node", "parent", (F.col("kids") - F.coalesce("leaves", zero)).alias("kids"),
            *each(lambda v: F.col(own[v]) + F.coalesce(v, zero)), *up.values()).checkpoint()

        # Take out nodes with one child whose hash is below their neighbours', so never two in a row.
        def rank(node: str) -> Column:
            return F.xxhash64(F.lit(k), node)

        single = left.where((F.col("kids") == 1) & F.col("parent").isNotNull() & (rank("node") < rank("parent")))
        single = single.select(F.col("node").alias("gone"), F.col("parent").alias("above"),
                               F.struct(*own.values(), *up.values()).alias("its"))
        taken = left.join(single, left["parent"] == single["gone"]).where(rank("gone") < rank("node")).select(
            "gone", "above", "node", *((F.col("its")[own[v]] + F.col(up[v])).alias(v) for v in values),
            *((F.col("its")[own[v]] + F.col("its")[up[v]] + F.col(up[v])).alias(f"new {v}") for v in values)).checkpoint()
        if taken.isEmpty():
            continue
        chains.append(taken.select("gone", "node", *values))
        left = (left.join(taken.select(F.col("gone").alias("node")), "node", "left_anti")
                .join(taken.drop("gone", *values), "node", "left")
                .select("node", F.coalesce("above", "parent").alias("parent"), "kids", *own.values(),
                        *(F.coalesce(f"new {v}", up[v]).alias(up[v]) for v in values)).checkpoint())
    for taken in reversed(chains):  # the sum of a node taken out is its child's and what lay between
        below = reduce(DataFrame.unionByName, sums).toDF("node", *own.values())
        sums.append(taken.join(below, "node").select(
            F.col("gone").alias("node"), *((F.col(v) + F.col(own[v])).alias(v) for v in values)).checkpoint())
    return reduce(DataFrame.unionByName, sums, tree.select("node", *(F.col(v).cast("long").alias(v) for v in values)).limit(0))
