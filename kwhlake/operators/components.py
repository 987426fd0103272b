"""Connected components of a bipartite graph of entities and shared values.

Entities (such as client ids) are linked when they share a value (such as an
identity number); links are transitive.  Each component is labelled with its
smallest entity.  The computation is iterative min-label propagation on
DataFrames: every round moves each value's smallest label to all its entities
and then lets every label jump to its own label's label, which shortens long
chains quickly.  The smallest and largest label of each value start the next round
and also tell whether there has to be one.  All steps are distributed, and
lineage is cut with reliable checkpoints in the shared checkpoint folder, so a
lost executor costs at most the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, node: str, value: str,
                         checkpoint_every: int = 1) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has one row per (node, value) link, repeats allowed; a node whose
    value is NULL is linked to nothing but still appears.  Returns ``node`` and
    ``group_id``.  Loops until the nodes of every value agree; the number of rounds grows
    with the logarithm of the longest chain, not with the data size.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = (edges.select(F.col(node).alias("n"), F.col(value).alias("v"))
                  .filter(F.col("n").isNotNull()).distinct())
    links = links.checkpoint()
    pairs = links.filter(F.col("v").isNotNull())
    alone = links.filter(F.col("v").isNull()).select("n", F.col("n").alias("label"))
    # Smallest label among the nodes holding each value; at first every node is its own label.
    held = pairs.groupBy("v").agg(F.min("n").alias("lowest"))
    round_no = 0
    while True:
        round_no += 1
        # Smallest label reachable through any value of a node.  The node holds the value
        # itself, so its own label is never smaller.
        stepped = (pairs.join(held.select("v", "lowest"), "v").select("n", F.col("lowest").alias("label"))
                        .unionByName(alone).groupBy("n").agg(F.min("label").alias("label")))
        # Pointer jump: adopt the label of your label.
        parent = stepped.select(F.col("n").alias("p"), F.col("label").alias("plabel"))
        labels = (stepped.join(parent, stepped["label"] == parent["p"], "left")
                         .select("n", F.least("label", F.coalesce("plabel", "label")).alias("label")))
        if round_no % checkpoint_every == 0:
            labels = labels.checkpoint()
        # Once all nodes that hold a value agree, for every value, so do whole components.
        held = (pairs.join(labels, "n").groupBy("v")
                     .agg(F.min("label").alias("lowest"), F.max("label").alias("highest")).checkpoint())
        if held.filter(F.col("lowest") != F.col("highest")).limit(1).count() == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("group_id"))


def component_sizes(labels: DataFrame, node: str) -> DataFrame:
    """Add ``group_size``: the number of nodes sharing the node's ``group_id``."""
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select(node, "group_id", "group_size")
