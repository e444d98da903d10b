"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqloop.sources.storage import materialize, new_work_dir

#: With up to so many links, the smallest neighbours (16 bytes a node) are broadcast; beyond, they are joined by a shuffle.
BROADCAST_LINKS = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node but the roots.

    ``links`` has two columns of numbers.  Each round ties the larger neighbours
    of every node to its smallest neighbour, then the smaller ones, until all
    hang on their root; rounds grow with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    edges, before, turn = materialize(spark, edges, f"{folder}/0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38)"))).first()
        if state == before or not state[0]:
            return edges
        few = F.broadcast if state[0] <= BROADCAST_LINKS else lambda some: some
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        # A node's larger neighbours are the edges in which it is the root.
        large = edges.join(few(least.withColumnRenamed("node", "root")), "root").select("node", F.col("least").alias("root"))
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(few(least), "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        turn += 1
        edges, before = materialize(spark, small.where("node != root").distinct(), f"{folder}/{turn}"), state


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` of earlier links, whose result is ``roots``, and new ones between their roots or new nodes."""
    new = components(links)
    moved = roots.join(new.select(F.col("node").alias("root"), F.col("root").alias("to")), "root", "left")
    return moved.select("node", F.coalesce("to", "root").alias("root")).union(new)
