"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.plans.workspace import materialize


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Every node takes the smallest label among its neighbours, then the label of its label, until nothing
    changes.  Each round is written out, so a lost executor costs one round at most.  Labels meet at a hub
    before they are shuffled, as minima.  A node that is only linked to itself is left out.
    """
    both = materialize(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .filter("a <> b").distinct(), "components")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                         .select("node", F.least("node", "near").alias("component")), "components")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        met = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        of_label = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        step = materialize(met.join(of_label, "label").select(
            "node", "old", F.least("label", "further").alias("component")), "components")
        labels = step.select("node", "component")
        if not step.filter("component <> old").limit(1).count():
            return labels
