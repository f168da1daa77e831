"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelab.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); ``component`` is the smallest node reachable.

    Every node takes the smallest label among its neighbours and then the label of that label, until nothing
    changes, so the number of rounds grows with the logarithm of a chain's length. Labels are aggregated before
    they are shuffled; a node with very many edges does not gather them in one task. Each round's labels are
    written to shared storage. Without edges the result is empty; edges with a null end are ignored.
    """
    edges = edges.where("a is not null and b is not null and a <> b").select("a", "b")
    both = stage(edges.union(edges.select("b", "a")).distinct(), "component-edges")
    smallest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = stage(smallest.select("node", F.least("node", "b").alias("component"), F.lit(True).alias("changed")), "component-labels")
    while not labels.where("changed").isEmpty():
        plain = labels.select("node", "component")
        near = both.join(plain, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        moved = plain.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("next"))
        jumps = plain.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        target = F.least("next", "jump")
        labels = stage(
            moved.join(jumps, "next").select("node", target.alias("component"), (target != F.col("component")).alias("changed")),
            "component-labels",
        )
    return labels.select("node", "component")
