"""Connected components of a graph of any size, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.session import ensure_checkpoint_dir


def _closest(edges: DataFrame) -> DataFrame:
    """``(node, least)``: the smallest neighbour of every node, itself included."""
    return edges.groupBy("node").agg(F.least(F.min("near"), "node").alias("least"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("node", "near").union(
        edges.select(F.col("near").alias("node"), F.col("node").alias("near")))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node of an edge, root being the smallest node it can reach.

    Alternates two steps until the edges stay the same: every larger neighbour of a node is
    linked to the node's smallest neighbour, then every smaller one is.  Each step keeps the
    components and brings them closer to stars, so the number of rounds grows with the
    logarithm of the longest path.  A node with very many edges costs one row in the grouped
    minimum and a join that adaptive execution can split.  Every round is checkpointed to the
    shared folder, so a lost executor costs no more than one round.

    Edges with a null end or with equal ends are ignored; repeated edges change nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint())
    seen = None
    while True:
        around = _both_ways(edges)
        edges = (around.where("near > node").join(_closest(around), "node")
                 .select(F.col("near").alias("node"), F.col("least").alias("near"))
                 .distinct())
        below = _closest(edges)
        edges = (edges.join(below, "node").where("near > least")
                 .select(F.col("near").alias("node"), F.col("least").alias("near"))
                 .union(below.select("node", F.col("least").alias("near")))
                 .distinct().checkpoint())
        # Equal sums of row hashes over equally many edges: the round changed nothing.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select("node", F.col("near").alias("root")).union(
        edges.select(F.col("near").alias("node"), F.col("near").alias("root")).distinct())
