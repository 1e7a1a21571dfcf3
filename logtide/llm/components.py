"""Connected components of a link table by repeated joins, without driver state.

Each round lets every node take the smallest label among itself and its
neighbours and then jump to the label of that label, so labels travel ever
further; rounds grow with the logarithm of the longest chain. Labels are
written to the shared checkpoint folder each round, which cuts the lineage
and survives lost executors. Only the number of changed labels reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a``, ``b``); the label is the smallest node reachable."""
    checkpoint_root(links.sparkSession)
    both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    both = both.where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        taken = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("label").alias("far"))
        moved = taken.join(jump, "new").select("node", "label", F.least("new", "far").alias("new")).checkpoint()
        changed = moved.where("new < label").limit(1).count()
        labels = moved.select("node", F.col("new").alias("label"))
        if not changed:
            return labels
