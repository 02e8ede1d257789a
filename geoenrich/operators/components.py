"""Connected components of a graph held as DataFrames.

Each round hooks every node to its smallest neighbour, compresses the
resulting trees to stars by pointer jumping, and contracts every star into its
root.  Every tree has at least two nodes, so the graph at least halves per
round and the loop ends after O(log n) rounds; the Spark driver only reads counts.
Each round is checkpointed, so lineage stays short and a lost executor costs a
re-read, not a recompute of earlier rounds.  The component label is the
smallest node of the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.sources.workspace import checkpoint

MAX_ROUNDS = 64


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type (either direction; self loops are ignored).  Returns
    ``(node, component)``.
    """
    e = edges.where(F.col("src") != F.col("dst"))
    e = e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    e = checkpoint(e.distinct())
    labels = checkpoint(nodes.select("node", F.col("node").alias("component")).distinct())

    for _ in range(MAX_ROUNDS):
        if e.isEmpty():
            break
        parent = e.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("p"))
        parent = parent.select("node", F.least("node", "p").alias("p"))
        parent = checkpoint(parent)
        while True:
            pp = parent.alias("a").join(parent.alias("b"), F.col("a.p") == F.col("b.node"), "left").select(
                F.col("a.node").alias("node"), F.coalesce(F.col("b.p"), F.col("a.p")).alias("p")
            )
            pp = checkpoint(pp)
            changed = pp.join(parent, ["node"]).where(pp["p"] != parent["p"]).limit(1).count()
            parent = pp
            if changed == 0:
                break
        labels = labels.join(parent, labels["component"] == parent["node"], "left").select(
            labels["node"], F.coalesce(parent["p"], labels["component"]).alias("component")
        )
        labels = checkpoint(labels)
        moved = e.join(parent.withColumnRenamed("node", "src").withColumnRenamed("p", "ps"), "src", "left")
        moved = moved.join(parent.withColumnRenamed("node", "dst").withColumnRenamed("p", "pd"), "dst", "left")
        moved = moved.select(
            F.coalesce("ps", "src").alias("src"), F.coalesce("pd", "dst").alias("dst")
        ).where(F.col("src") != F.col("dst"))
        e = checkpoint(moved.distinct())
    else:
        raise RuntimeError("connected components did not converge")
    return labels
