"""Stock-activity profiles of the whole log, with sketches where exact answers cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.operators.dedup import distinct_entries
from vendorlens.operators.sketches import frequent_values
from vendorlens.sources.readers import SourceTables


def approx_distinct_items_per_supplier(t: SourceTables, cfg: ScorecardConfig | None = None,
                                       rsd: float = 0.02) -> DataFrame:
    """Per supplier over all receipts: exact receipt count and estimated distinct items."""
    receipt_type = cfg.receipt_type if cfg is not None else 12
    rec = t.movement.where((F.col("tran_type") == receipt_type)
                           & F.col("supplier_id").isNotNull() & F.col("item_id").isNotNull())
    rec = distinct_entries(rec.select("log_id", "supplier_id", "item_id"), ["log_id"])
    return rec.groupBy("supplier_id").agg(
        F.count("*").alias("receipts"),
        F.approx_count_distinct("item_id", rsd).alias("approx_items"))


def heavy_hitter_items(t: SourceTables, cfg: ScorecardConfig | None = None,
                       phi: float = 0.01) -> DataFrame:
    """Items with at least ``phi`` of all log entries (each log id counted once)."""
    rows = distinct_entries(t.movement.select("log_id", "item_id"), ["log_id"])
    return frequent_values(rows, "item_id", phi)
