"""Connected components of an undirected graph as iterated DataFrame joins.

Alternates two steps that keep the components and shorten their paths: first
every node hands its larger neighbours to the smallest node it knows, then
every node hands over its smaller ones. Chains halve with each round, so the
number of rounds grows with the logarithm of the longest path, not with its
length. In the end every node is linked to the smallest node of its component
alone. A step is a grouped minimum and a join on node id; no neighbourhood is
ever collected, and each round's links are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.workspace import cut_lineage


def _hand_over(links: DataFrame) -> DataFrame:
    """Link every ``v`` next to a ``u``, and ``u`` itself, to the smallest node that ``u`` knows."""
    smallest = links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    handed = links.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return handed.unionByName(own).where("a != b").distinct()


def _shorten(links: DataFrame) -> DataFrame:
    """One round on links (a, b) with a > b."""
    down = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    up = links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    smallest = down.unionByName(up).groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    larger = up.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _hand_over(larger.where("u != v").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every node; ``edges`` holds (src, dst) pairs of node ids, ``component`` is the smallest id."""
    links = edges.where("src != dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    links, before = cut_lineage(links.distinct()), None
    while True:
        # Links that a round leaves as they are all end at their component's smallest node.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, links = state, cut_lineage(_shorten(links))
    return (
        nodes.select("id").distinct()
        .join(links.withColumnRenamed("a", "id"), "id", "left")
        .select("id", F.coalesce("b", "id").alias("component"))
    )
