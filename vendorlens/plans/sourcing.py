"""Sourcing structure: which suppliers compete for the same items."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.operators.graph import bipartite_components
from vendorlens.plans.price import order_lines
from vendorlens.sources.readers import SourceTables


def supplier_sourcing_groups(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Suppliers linked directly or through chains of shared items over the trailing window.

    ``group_id`` is the smallest supplier id of the component and ``group_size`` its number of
    suppliers; a supplier sharing no item is a group of one.
    """
    lines = order_lines(t, cfg).where(F.col("supplier_id").isNotNull()).select("supplier_id", "item_id")
    edges = lines.where(F.col("item_id").isNotNull()).distinct()
    nodes = lines.select("supplier_id").distinct()
    labels = bipartite_components(edges, "supplier_id", "item_id", nodes)
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select("supplier_id", "group_id", "group_size")
