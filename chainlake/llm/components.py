"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.workspace import Workspace


def components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is one of its nodes.

    Each round maps every node to its smallest neighbour (or itself) and
    relabels the links, which drops those inside a contracted group.  Node ids
    are expected to be hashes, so that long chains shrink by a constant factor
    in each round.  Minima are aggregated before the shuffle, so a node with
    very many links does not gather them in one task.
    """
    edges = work.save(f"{name}-links-0", links.select("a", "b").where("a <> b").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = work.save(f"{name}-labels-0", nodes.withColumn("component", F.col("node")))
    step = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("b"))
        parents = work.save(f"{name}-parents-{step}", nearest.select("a", F.least("a", "b").alias("parent")))
        moved = labels.join(parents.withColumnRenamed("a", "component"), "component", "left")
        new_labels = work.save(f"{name}-labels-{step + 1}",
                               moved.select("node", F.coalesce("parent", "component").alias("component")))
        ends = edges.join(parents, "a").select(F.col("parent").alias("a"), "b")
        ends = ends.join(parents.withColumnRenamed("a", "b").withColumnRenamed("parent", "p"), "b")
        ends = ends.where("a <> p").select(F.least("a", "p").alias("a"), F.greatest("a", "p").alias("b"))
        new_edges = work.save(f"{name}-links-{step + 1}", ends.distinct())
        work.drop(f"{name}-links-{step}", f"{name}-labels-{step}", f"{name}-parents-{step}")
        edges, labels, step = new_edges, new_labels, step + 1
    return labels
