"""Connected components of an undirected graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoforge.session import shared_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id of each node's component.

    Min-label propagation with pointer jumping: every round each edge offers
    the label of one end to the other end and to that end's own label, each
    node takes the smallest label offered, then jumps to its label's label.
    Labels only fall, so the loop ends when none changes, and only then is the
    result returned. Offering labels to labels joins whole chains at once, so
    long chains take few rounds. The label table is checkpointed to the shared
    checkpoint folder after every round, so the plan stays short and a lost
    executor only recomputes one round.

    ``nodes``: column ``node``. ``edges``: ``a, b`` (either direction).
    """
    shared_dir(nodes.sparkSession)  # sets the checkpoint folder where it is unset
    both = (edges.select("a", "b")
            .unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where(F.col("a") != F.col("b")).distinct()).checkpoint(eager=True)
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint(eager=True)
    while True:
        offers = (both.join(labels.select(F.col("node").alias("a"), F.col("label").alias("own")), "a")
                  .join(labels.select(F.col("node").alias("b"), "label"), "b")
                  .where("label < own")
                  .select(F.explode(F.array("a", "own")).alias("node"), "label"))
        proposed = labels.unionByName(offers).groupBy("node").agg(
            F.min("label").alias("label"))
        jumped = (proposed.join(proposed.select(F.col("node").alias("label"),
                                                F.col("label").alias("_up")), "label", "left")
                  .select("node", F.least("label", F.coalesce("_up", "label")).alias("label")))
        jumped = jumped.checkpoint(eager=True)
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
