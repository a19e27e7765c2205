"""Open order backlog: what suppliers still owe on open purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.text import has_prefix
from vendorlens.operators.dedup import distinct_entries
from vendorlens.plans.ingest import current_revisions
from vendorlens.sources.readers import SourceTables

QTY_SUM = "decimal(30,6)"


def open_order_backlog(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Per open order and item: ordered, received to date, outstanding quantity and age.

    Only the current (highest) revision of an order counts, so revisions never add up here.
    Orders are regular (``PMS``), open or partly received, placed on or before ``as_of``;
    lines are open inventory lines. Received is the net quantity of receipts up to ``as_of``
    (returns subtract). Rows with nothing outstanding are left out.
    """
    heads = current_revisions(distinct_entries(t.po_header, ["po_id", "po_rev"]))
    heads = heads.where(F.col("po_status").isin(*cfg.po_statuses)
                        & has_prefix(F.col("po_id"), *cfg.po_prefixes)
                        & (F.col("order_date") <= F.lit(cfg.as_of))).select(
        "po_id", "po_rev", "supplier_id", "order_date")
    lines = distinct_entries(
        t.po_line.where((F.col("line_type") == cfg.line_type) & (F.col("line_status") == 1)
                        & F.col("item_id").isNotNull())
        .select("po_id", "po_rev", "line_id", "item_id", "ordered_qty"),
        ["po_id", "po_rev", "line_id"])
    ordered = (heads.join(lines, ["po_id", "po_rev"])
               .groupBy("po_id", "supplier_id", "item_id", "order_date")
               .agg(F.sum("ordered_qty").cast(QTY_SUM).alias("ordered")))
    received = (distinct_entries(
        t.movement.where((F.col("tran_type") == cfg.receipt_type)
                         & (F.col("tran_date") <= F.lit(cfg.as_of)) & F.col("po_id").isNotNull())
        .select("log_id", "po_id", "item_id", "qty"), ["log_id"])
        .groupBy("po_id", "item_id").agg(F.sum("qty").cast(QTY_SUM).alias("received")))
    out = ordered.join(received, ["po_id", "item_id"], "left").withColumn(
        "received", F.coalesce("received", F.lit(0)).cast(QTY_SUM))
    outstanding = (F.col("ordered") - F.col("received")).cast(QTY_SUM)
    return (out.withColumn("outstanding", outstanding).where(F.col("outstanding") > 0)
            .select("po_id", "supplier_id", "item_id", "order_date", "ordered", "received",
                    "outstanding",
                    F.datediff(F.lit(cfg.as_of), F.col("order_date")).alias("age_days")))
