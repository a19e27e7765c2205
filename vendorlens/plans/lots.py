"""Supplier lots traced through stock to the jobs that used them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.text import lot_key
from vendorlens.operators.dedup import distinct_entries
from vendorlens.sources.readers import SourceTables

#: Arrivals of an item that one stretch of its stock holds on average, see job_lot_trace.
STRETCH_ARRIVALS = 16
QUANTITY = "decimal(30,6)"


def stock_flow(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Arrivals of lots in stock and departures from it, each with the span of stock it concerns.

    An item's stock is a line on which arrivals stand end to end, oldest first. A departure takes the
    span ``start`` to ``end`` that follows what was taken before. What exceeds the stock of its time
    is not on the line, so later arrivals don't make up for it: the shortage so far is the greatest
    surplus of departures over arrivals until then. ``length`` holds a few arrivals of the item. As arrivals come before departures on each day,
    it follows from daily totals, and only a single day's entries are ever put in order together.
    """
    moves = t.movement.where(F.col("tran_date").isNotNull() & F.col("item_id").isNotNull() & (F.col("qty") > 0))
    transfer = F.col("tran_type") == cfg.transfer_type
    arrival = (transfer & (F.col("loc_id") == cfg.pass_loc) & (F.col("to_loc") == cfg.stock_loc)
               & F.col("note").startswith(cfg.lot_prefix))
    departure = (transfer | (F.col("tran_type") == cfg.issue_type)) & (F.col("loc_id") == cfg.stock_loc)
    flow = distinct_entries(moves.where(arrival | departure).select(
        "log_id", "item_id", "tran_date", F.col("qty").cast(QUANTITY).alias("qty"), "tran_type", "job_id",
        lot_key(F.col("note"), cfg.lot_delimiter).alias("lot"), F.coalesce(arrival, F.lit(False)).alias("arrives")), ["log_id"])

    total = lambda c: F.coalesce(F.sum(F.when(c, F.col("qty"))), F.lit(0)).cast(QUANTITY)
    days = flow.groupBy("item_id", "tran_date").agg(total(F.col("arrives")).alias("came"), total(~F.col("arrives")).alias("went"),
                                                    F.count_if("arrives").alias("lots"))
    so_far = Window.partitionBy("item_id").orderBy("tran_date").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("item_id")
    length = F.ceil(F.try_divide(F.sum("came").over(whole), F.sum("lots").over(whole)) * STRETCH_ARRIVALS)
    days = (days.withColumn("length", length.cast("decimal(30,0)"))
            .withColumns({"came_by_then": F.sum("came").over(so_far), "went_by_then": F.sum("went").over(so_far)})
            .withColumn("shortage", F.greatest(F.lit(0), F.max(F.col("went_by_then") - F.col("came_by_then")).over(before)))
            .select("item_id", "tran_date", "length", F.col("came_by_then").cast(QUANTITY), "shortage",
                    (F.col("came_by_then") - F.col("came")).alias("came_before"),
                    (F.col("went_by_then") - F.col("went")).alias("went_before")))

    of_day = Window.partitionBy("item_id", "tran_date", "arrives").orderBy("log_id").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.sum("qty").over(of_day)
    at = lambda went: went - F.greatest(F.col("shortage"), went - F.col("came_by_then"))
    went = F.col("went_before") + F.col("reached")
    return (flow.withColumn("reached", reached).join(days, ["item_id", "tran_date"])
            .withColumn("end", F.when(F.col("arrives"), F.col("came_before") + F.col("reached")).otherwise(at(went)).cast(QUANTITY))
            .withColumn("start", F.when(F.col("arrives"), F.col("end") - F.col("qty")).otherwise(at(went - F.col("qty"))).cast(QUANTITY))
            .where("start < end")
            .select("log_id", "item_id", "tran_date", "tran_type", "job_id", "lot", "arrives", "start", "end", "length"))


def job_lot_trace(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """From which supplier lots the parts issued to each job came, oldest stock first.

    One row per issue and lot. Issues and arrivals meet by overlapping spans of stock. An item's stock
    is cut into stretches that hold a few arrivals each, so a busy item is dealt to many tasks.
    """
    flow = stock_flow(t, cfg).withColumn(
        "stretch", F.explode(F.expr("sequence(start div length, (end - 0.000001) div length)")))
    lots = flow.where("arrives").select("item_id", "stretch", "lot", F.col("start").alias("lot_start"), F.col("end").alias("lot_end"))
    issues = flow.where(~F.col("arrives") & (F.col("tran_type") == cfg.issue_type)).drop("lot", "arrives", "tran_type")
    low = F.greatest("start", "lot_start", (F.col("stretch") * F.col("length")).cast(QUANTITY))
    high = F.least("end", "lot_end", ((F.col("stretch") + 1) * F.col("length")).cast(QUANTITY))
    used = (issues.join(lots, ["item_id", "stretch"]).withColumn("used", (high - low).cast(QUANTITY)).where("used > 0")
            .groupBy("log_id", "lot", "item_id", "job_id", "tran_date").agg(F.sum("used").cast(QUANTITY).alias("qty")))
    received = (t.movement.where((F.col("tran_type") == cfg.receipt_type) & (F.col("loc_id") == cfg.dock_loc)
                                 & F.col("tran_date").isNotNull() & (F.col("qty") > 0))
                .groupBy(lot_key(F.col("note"), cfg.lot_delimiter).alias("lot"), "item_id")
                .agg(F.min(F.struct("tran_date", "log_id", "supplier_id"))["supplier_id"].alias("supplier_id")))
    return used.join(received, ["lot", "item_id"], "left").select(
        "log_id", "lot", "item_id", "job_id", "tran_date", "supplier_id", "qty")
