"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklytics.session import reliable_checkpoint


def scrambled(node: Column) -> Column:
    """A one-to-one, random-looking reordering of 64-bit integers.

    Choosing smallest neighbours in this order shortens a chain of consecutive
    ids by a constant factor a round instead of one node. Each half of the
    bits is combined with a hash of the other, which can be undone.
    """
    low = F.lit((1 << 32) - 1)
    node = node.bitwiseXOR(F.shiftleft(F.hash(node.bitwiseAND(low)).cast("long"), 32))
    return node.bitwiseXOR(F.hash(F.shiftrightunsigned(node, 32)).cast("long").bitwiseAND(low))


def components(edges: DataFrame) -> DataFrame:
    """For every node of the edges ``a``, ``b`` (64-bit ids) the smallest id it is linked to.

    Returns ``node`` and ``class_id``. Each round moves every node to its
    smallest neighbour or itself, twice, and drops edges that close on one node; only
    smallest values are aggregated, so a node with very many edges costs one
    row a task. Rounds are cut off from each other by reliable checkpoints.
    """
    left = reliable_checkpoint(
        edges.select(scrambled(F.col("a")).alias("a"), scrambled(F.col("b")).alias("b"))
        .where("a != b").distinct())
    roots = (edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
             .withColumn("root", scrambled(F.col("node"))))
    while not left.isEmpty():
        parents = reliable_checkpoint(
            left.union(left.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
            .select(F.col("a").alias("child"), F.least("a", "b").alias("parent")))
        # Two steps at once: a node's parent has a parent of its own.
        above = parents.toDF("parent", "top")
        parents = reliable_checkpoint(parents.join(above, "parent").select("child", "top"))
        roots = (roots.join(parents, F.col("root") == F.col("child"), "left")
                 .select("node", F.coalesce("top", "root").alias("root")))
        for end, other in (("a", "b"), ("b", "a")):
            left = (left.join(parents, F.col(end) == F.col("child"))
                    .select(F.col("top").alias(end), other))
        left = reliable_checkpoint(left.where("a != b").select("a", "b").distinct())
    roots = reliable_checkpoint(roots)
    names = reliable_checkpoint(roots.groupBy("root").agg(F.min("node").alias("class_id")))
    return roots.join(names, "root").select("node", "class_id")
