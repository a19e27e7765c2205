"""Data-quality checks run before scoring, and operational summaries of the stock log."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.operators.dedup import distinct_entries
from vendorlens.operators.filters import qualifying_orders
from vendorlens.sources.readers import SourceTables


def orphan_po_lines(t: SourceTables, cfg: ScorecardConfig | None = None) -> DataFrame:
    """Order lines whose (po_id, po_rev) has no header; lines with null keys are orphans too."""
    lines = distinct_entries(t.po_line.select("po_id", "po_rev", "line_id", "item_id"),
                             ["po_id", "po_rev", "line_id"])
    heads = t.po_header.select("po_id", "po_rev")
    return lines.join(heads, ["po_id", "po_rev"], "left_anti")


def orphan_receipts(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Receipts naming a purchase order or an item that the exports do not know."""
    rec = distinct_entries(
        t.movement.where(F.col("tran_type") == cfg.receipt_type).select("log_id", "po_id", "item_id"),
        ["log_id"])
    known_po = t.po_header.select("po_id").distinct().withColumn("po_known", F.lit(True))
    known_item = t.item_master.select("item_id").distinct().withColumn("item_known", F.lit(True))
    flagged = rec.join(known_po, "po_id", "left").join(known_item, "item_id", "left")
    bad_po = F.col("po_id").isNotNull() & F.col("po_known").isNull()
    bad_item = F.col("item_id").isNotNull() & F.col("item_known").isNull()
    return flagged.where(bad_po | bad_item).select(
        "log_id", "po_id", "item_id",
        F.when(bad_po & bad_item, "both").when(bad_po, "unknown_po")
        .otherwise("unknown_item").alias("reason"))


def duplicate_log_entries(t: SourceTables, cfg: ScorecardConfig | None = None) -> DataFrame:
    """Log ids delivered more than once, with the number of copies."""
    return (t.movement.groupBy("log_id").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def supplier_name_variants(t: SourceTables, cfg: ScorecardConfig | None = None) -> DataFrame:
    """Suppliers typed with two or more distinct names, names in ascending binary order.

    Names are first reduced to distinct (supplier, name) pairs, so the per-supplier list holds
    only spelling variants, however many orders a supplier has.
    """
    names = (t.po_header.where(F.col("supplier_id").isNotNull() & F.col("supplier_name").isNotNull())
             .select("supplier_id", "supplier_name").distinct())
    return (names.groupBy("supplier_id")
            .agg(F.count("*").alias("name_count"),
                 F.array_sort(F.collect_list("supplier_name")).alias("names"))
            .where(F.col("name_count") >= 2))


def order_revision_conflicts(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Orders with several qualifying revisions, whose quantities lead time adds together."""
    heads = distinct_entries(
        qualifying_orders(t.po_header, cfg).select("po_id", "po_rev", "order_date", "supplier_id"),
        ["po_id", "po_rev"])
    return (heads.groupBy("po_id")
            .agg(F.count("*").alias("revisions"),
                 F.count_distinct("order_date").alias("order_dates"),
                 F.count_distinct("supplier_id").alias("suppliers"))
            .where(F.col("revisions") >= 2))


def movement_daily_summary(t: SourceTables, cfg: ScorecardConfig | None = None) -> DataFrame:
    """Entries, distinct items and total quantity per day, transaction type and route.

    Two partial aggregates (per route and item, then per route) keep a busy day's route from
    gathering its rows in one task.
    """
    keys = ["tran_date", "tran_type", "loc_id", "to_loc"]
    rows = distinct_entries(t.movement.select("log_id", *keys, "item_id", "qty"), ["log_id"])
    per_item = rows.groupBy(*keys, "item_id").agg(F.count("*").alias("n"), F.sum("qty").alias("q"))
    return per_item.groupBy(*keys).agg(
        F.sum("n").alias("entries"), F.count("item_id").alias("items"),
        F.sum("q").cast("decimal(30,6)").alias("total_qty"))


def received_quantity_reconciliation(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Received quantity per order and item: as kept on the order lines against the stock log.

    The order side counts inventory lines of the newest revision; the log side nets all receipts
    and returns, whatever their date. ``status`` tells whether the two agree, differ, or only one
    side knows the item.
    """
    newest = t.po_line.groupBy("po_id").agg(F.max("po_rev").alias("po_rev"))
    lines = distinct_entries(
        t.po_line.where((F.col("line_type") == cfg.line_type) & F.col("item_id").isNotNull())
        .select("po_id", "po_rev", "line_id", "item_id", "received_qty"), ["po_id", "po_rev", "line_id"])
    on_order = (lines.join(newest, ["po_id", "po_rev"]).groupBy("po_id", "item_id")
                .agg(F.sum(F.coalesce("received_qty", F.lit(0))).alias("line_qty")))
    receipts = distinct_entries(
        t.movement.where((F.col("tran_type") == cfg.receipt_type) & F.col("po_id").isNotNull()
                         & F.col("item_id").isNotNull())
        .select("log_id", "po_id", "item_id", "qty"), ["log_id"])
    in_log = receipts.groupBy("po_id", "item_id").agg(F.sum("qty").alias("log_qty"))
    line_qty, log_qty = (F.coalesce(c, F.lit(0)).cast("decimal(30,6)") for c in ("line_qty", "log_qty"))
    status = (F.when(F.col("line_qty").isNull(), "not_on_order").when(line_qty == log_qty, "agrees")
              .when(F.col("log_qty").isNull(), "not_in_log").otherwise("differs"))
    return on_order.join(in_log, ["po_id", "item_id"], "full").select(
        "po_id", "item_id", line_qty.alias("line_qty"), log_qty.alias("log_qty"),
        (log_qty - line_qty).cast("decimal(30,6)").alias("difference"), status.alias("status"))
