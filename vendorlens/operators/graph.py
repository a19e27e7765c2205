"""Connected components with DataFrame joins.

Edges are rewired by alternating star steps: every node links its larger neighbours to its
smallest neighbour, then its smaller neighbours to the smallest of them. Each pair of steps
shortens chains geometrically, so the number of steps grows with the logarithm of the longest
chain, not with its length, and the number of edges never grows. Edges are checkpointed to the
shared folder after each pair of steps, so the plan stays short and lost executors cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vendorlens.sources.sinks import ensure_checkpoint_dir


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over distinct edges ``(hi, lo)`` with hi > lo."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("low"))
    large = (both.where("near > node").join(least, "node")
             .select(F.col("near").alias("hi"), F.least("node", "low").alias("lo")).distinct())
    least = large.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = large.join(least, "hi").where("lo > low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("low").alias("lo"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``edges`` links columns ``a`` and ``b`` of one ordered type; nulls and loops are ignored.
    ``component`` is the smallest node reachable. Nodes missing from the result are their own
    component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen, links = state, _stars(links).checkpoint()


def bipartite_components(edges: DataFrame, left: str, right: str, nodes: DataFrame | None = None) -> DataFrame:
    """Component of every left node: ``(left, group_id)``, the smallest left id in it.

    ``edges`` holds (left, right) pairs without nulls; ``nodes`` optionally adds left nodes that
    have no edge (each is its own component).
    """
    pairs = edges.select(left, right).distinct()
    first = pairs.groupBy(right).agg(F.min(left).alias("_first"))
    found = connected_components(pairs.join(first, right), left, "_first").withColumnRenamed("node", left)
    base = pairs.select(left) if nodes is None else pairs.select(left).unionByName(nodes.select(left))
    return (base.distinct().join(found, left, "left")
            .select(left, F.coalesce("component", left).alias("group_id")))
