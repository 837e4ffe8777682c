"""Connected components of large graphs by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (long columns ``a`` and ``b``); nodes of one component share a root.

    Each round, every node moves to the first of itself and its neighbours in some order, and links between nodes
    that met disappear. The order is the nodes' own in even rounds, which ends stars at once, and a hash in odd
    ones, which shortens long chains by a constant factor. Groups are reduced before any shuffle.
    """
    work_dir(links.sparkSession)
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    k = 0
    while not links.isEmpty():
        order = F.col if k % 2 == 0 else lambda c: F.xxhash64(F.lit(k), c)
        ways = links.select(F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")),
                                              F.struct(F.col("b").alias("x"), F.col("a").alias("y")))).alias("w")).select("w.*")
        first = F.min(F.struct(order("y").alias("o"), "y"))
        moves = ways.groupBy("x").agg(first.alias("f")).select(
            "x", F.when(F.col("f.o") < order("x"), F.col("f.y")).otherwise(F.col("x")).alias("to")).checkpoint()
        roots = (roots.join(moves, roots["root"] == moves["x"], "left")
                 .select("node", F.coalesce("to", "root").alias("root")).checkpoint())
        to_a, to_b = moves.toDF("a", "new_a"), moves.toDF("b", "new_b")
        links = (links.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
                 .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct().checkpoint())
        k += 1
    return roots
