"""Deliveries measured against the dates that suppliers promised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.text import has_prefix
from vendorlens.operators.dedup import distinct_entries
from vendorlens.operators.filters import inventory_lines
from vendorlens.plans.ingest import current_revisions
from vendorlens.sources.readers import SourceTables


def on_time_in_full(t: SourceTables, promises: DataFrame, cfg: ScorecardConfig) -> DataFrame:
    """Per supplier and month, how many ordered items arrived complete by the date first promised.

    Covers the last revision of every regular order that is open or partly received, without a date
    window. An item is complete on the first day by whose end its receipts, less returns, reach the
    ordered quantity. Items without a promise, or promised for a day after the log's last, don't count.
    """
    pair = ["po_id", "item_id"]
    heads = current_revisions(t.po_header.where(has_prefix(F.col("po_id"), *cfg.po_prefixes)).select(
        "po_id", "po_rev", "po_status", "supplier_id")).where(F.col("po_status").isin(*cfg.po_statuses))
    lines = distinct_entries(inventory_lines(t.po_line, cfg).where("item_id is not null").select(
        "po_id", "po_rev", "line_id", "item_id", "ordered_qty"), ["po_id", "po_rev", "line_id"])
    wanted = (lines.join(heads.select("po_id", "po_rev", "supplier_id"), ["po_id", "po_rev"])
              .groupBy(*pair, "supplier_id").agg(F.sum("ordered_qty").alias("wanted")).where("wanted > 0"))
    newest = t.movement.agg(F.max("tran_date")).scalar()
    first = F.min(F.struct(F.col("stated_at").isNull(), "stated_at", "promise_id", "promised_date"))
    promised = (promises.where("promised_date is not null").groupBy(*pair)
                .agg(first["promised_date"].alias("promised")).where(F.col("promised") <= newest))

    receipts = distinct_entries(t.movement.where((F.col("tran_type") == cfg.receipt_type) & F.col("tran_date").isNotNull())
                                .select("log_id", *pair, "tran_date", "qty"), ["log_id"])
    by_day = receipts.groupBy(*pair, "tran_date").agg(F.sum("qty").alias("qty"))
    so_far = Window.partitionBy(*pair).orderBy("tran_date")
    filled = (by_day.withColumn("there", F.sum("qty").over(so_far)).join(wanted.select(*pair, "wanted"), pair)
              .where("there >= wanted").groupBy(*pair).agg(F.min("tran_date").alias("filled")))
    days_late = F.datediff("filled", "promised")
    return (wanted.join(promised, pair).join(filled, pair, "left")
            .groupBy("supplier_id", F.trunc("promised", "month").alias("month"))
            .agg(F.count("*").alias("due"), F.count_if(days_late <= 0).alias("on_time"), F.count_if(days_late > 0).alias("late"),
                 F.avg(F.when(days_late > 0, days_late)).alias("mean_days_late"))
            .select("supplier_id", "month", "due", "on_time", "late", (F.col("on_time") / F.col("due")).alias("on_time_share"),
                    "mean_days_late"))
