"""Quality factor: incoming-inspection pass rate per supplier and item against its peers.

Goods flow: receipt at the dock -> transfer dock to inspection -> transfer inspection to passed
(or to rejected). The lot number links the steps through the note of each log entry.

Plan: the inspection and pass transfers are each summed per (lot, item) with one shuffle that
also removes log copies; dock receipts of active items join the inspected sums and then the
passed sums on (lot, item); the ratio of sums per (item, supplier) is rounded to 5 places and
benchmarked per item.

Known behaviour kept on purpose: a lot with no pass transfer leaves no row, so fully rejected
lots do not lower a pass rate (see ``fully_rejected_lots``); a dock receipt repeated for one lot
counts the lot once per receipt; only inspection transfers have their note suffix cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.numeric import ratio_units
from vendorlens.functions.scoring import quality_score, symmetric_quality_score
from vendorlens.functions.text import has_prefix, lot_key
from vendorlens.operators.dedup import distinct_entries, log_entries
from vendorlens.operators.filters import (
    active_items,
    dock_receipts as dock_receipt_rows,
    each_window,
    family_items,
    restrict_items,
    trailing_window,
    transfers,
    with_scoring_log,
)
from vendorlens.operators.stats import peer_stats, with_peer_stats
from vendorlens.sources.readers import SourceTables

RATE_PLACES = 5
_RATE_SCALE = float(10 ** RATE_PLACES)
QTY_SUM = "decimal(30,6)"


def dock_receipts(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Receipts at the dock of active items carrying a lot number, one row per log entry."""
    rows = dock_receipt_rows(t.movement, cfg).select(
        *cfg.held, "log_id", "item_id", "supplier_id", "note", "tran_date", "qty")
    return restrict_items(log_entries(t, rows), active_items(t.item_master, cfg)) \
        .select(*cfg.held, "log_id", "item_id", "supplier_id", "note", "tran_date", "qty")


def lot_quantities(t: SourceTables, rows: DataFrame, lot: F.Column, out: str, held: list[str]) -> DataFrame:
    """Sum of ``qty`` per (lot, item), each log entry counted once.

    With several windows, a list of sums: one for each set of windows that holds entries of the lot.
    """
    # Copies collapse in a hash aggregate that combines map-side; the sum is then partial too.
    deduped = log_entries(t, rows.select(*held, "log_id", "item_id", "qty", "note"))
    sums = deduped.withColumn("lot", lot).groupBy(*held, "lot", "item_id").agg(F.sum("qty").cast(QTY_SUM).alias(out))
    if not held:
        return sums
    return sums.groupBy("lot", "item_id").agg(F.collect_list(F.struct("windows", F.col(out).alias("qty"))).alias(out))


def lots_of_each_window(lots: DataFrame) -> DataFrame:
    """One row for each window that holds a lot's receipt, an inspection and a pass, with the quantities in it."""
    def total(name: str):
        inside = F.filter(name, lambda part: F.array_contains(part["windows"], F.col("as_of")))
        add = lambda done, part: (done + F.coalesce(part["qty"], F.lit(0))).cast(QTY_SUM)
        return F.when(F.size(inside) > 0, F.aggregate(inside, F.lit(0).cast(QTY_SUM), add))
    each = each_window(lots).withColumns({name: total(name) for name in ("inspected_qty", "passed_qty")})
    return each.where("inspected_qty is not null and passed_qty is not null")


def inspection_lot_quantities(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Quantity sent from the dock to inspection per lot (note before its first pipe) and item."""
    rows = transfers(t.movement, cfg.dock_loc, cfg.inspect_loc, cfg)
    return lot_quantities(t, rows, lot_key(F.col("note"), cfg.lot_delimiter), "inspected_qty", cfg.held)


def passed_lot_quantities(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Quantity released from inspection as passed per lot note (suffix kept) and item."""
    rows = transfers(t.movement, cfg.inspect_loc, cfg.pass_loc, cfg)
    return lot_quantities(t, rows, F.col("note"), "passed_qty", cfg.held)


def inspected_lots(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Each dock receipt whose note is an inspected lot, with the lot's inspected quantity."""
    t = with_scoring_log(t, cfg)
    rec = dock_receipts(t, cfg).select(*cfg.held, "log_id", "supplier_id", "item_id",
                                       F.col("note").alias("lot"))
    return rec.join(inspection_lot_quantities(t, cfg), ["lot", "item_id"]).select(
        *cfg.held, "log_id", "supplier_id", "item_id", "lot", "inspected_qty")


def passed_lots(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Inspected lots with their passed quantity; lots with no pass drop out."""
    t = with_scoring_log(t, cfg)
    return inspected_lots(t, cfg).join(passed_lot_quantities(t, cfg), ["lot", "item_id"]).select(
        *cfg.held, "log_id", "supplier_id", "item_id", "lot", "inspected_qty", "passed_qty")


def _rates(lots: DataFrame, by: list[str] = []) -> DataFrame:
    sums = lots.groupBy(*by, "item_id", "supplier_id").agg(
        F.sum("inspected_qty").cast(QTY_SUM).alias("inspected"),
        F.sum("passed_qty").cast(QTY_SUM).alias("passed"))
    return sums.withColumn("rate_units", ratio_units("passed", "inspected", RATE_PLACES))


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "pass_rate", (F.col("rate_units").cast("decimal(20,0)") / F.lit(10 ** RATE_PLACES))
        .cast("decimal(10,5)"))


def pass_rates(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Ratio of passed to inspected sums per (active item, supplier), rounded to 5 places."""
    t = with_scoring_log(t, cfg)
    return _with_rate(_rates(passed_lots(t, cfg))).select(
        "item_id", "supplier_id", "inspected", "passed", "pass_rate")


def _benchmarks_of(rates: DataFrame) -> DataFrame:
    return peer_stats(rates, ["item_id"], "rate_units", _RATE_SCALE).select(
        "item_id", F.col("n").alias("suppliers"), F.col("min_v").alias("min_rate"),
        F.col("max_v").alias("max_rate"), F.col("median_v").alias("median_rate"), "benchmark")


def quality_benchmarks(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Per active item: count, min, max, exact median and benchmark of its suppliers' rates."""
    t = with_scoring_log(t, cfg)
    return _benchmarks_of(_rates(passed_lots(t, cfg)))


def _family_rates(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    t = with_scoring_log(t, cfg)
    # Benchmarks are per item, so restricting to family items first changes no family score.
    lots = passed_lots(t, cfg)
    rates = restrict_items(_rates(lots_of_each_window(lots) if cfg.dates else lots, cfg.by), family_items(t.item_master, cfg))
    rates = with_peer_stats(rates, [*cfg.by, "item_id"], "rate_units", _RATE_SCALE).withColumnsRenamed(
        {"min_v": "min_rate", "max_v": "max_rate", "median_v": "median_rate"})
    return rates.withColumn("r", F.col("rate_units") / F.lit(_RATE_SCALE))


def quality_scorecard(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Pass-rate score per (family item, supplier), unrounded."""
    rates = _family_rates(t, cfg)
    return rates.select(*cfg.by, "item_id", "supplier_id",
                        quality_score(F.col("r"), F.col("benchmark")).alias("pass_rate_score"))


def symmetric_quality_scorecard(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Pass-rate score with the alternative formula whose slope depends on the benchmark."""
    rates = _family_rates(t, cfg)
    return rates.select(
        "item_id", "supplier_id",
        symmetric_quality_score(F.col("r"), F.col("benchmark")).alias("pass_rate_score"))


def quality_details(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Quality score with the sums, rate and the item's rate statistics behind it."""
    rates = _family_rates(t, cfg)
    return rates.select(
        "item_id", "supplier_id",
        quality_score(F.col("r"), F.col("benchmark")).alias("pass_rate_score"),
        F.col("inspected").cast("double").alias("inspected_qty"),
        F.col("passed").cast("double").alias("passed_qty"), F.col("r").alias("pass_rate"),
        F.col("min_rate").alias("rate_min"), F.col("max_rate").alias("rate_max"),
        F.col("median_rate").alias("rate_median"), F.col("benchmark").alias("rate_benchmark"))


def fully_rejected_lots(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Inspected lots with no pass transfer, which the pass rate leaves out."""
    t = with_scoring_log(t, cfg)
    insp = inspection_lot_quantities(t, cfg).where(
        F.col("lot").isNotNull() & (F.col("inspected_qty") > 0))
    return insp.join(passed_lot_quantities(t, cfg).select("lot", "item_id"),
                     ["lot", "item_id"], "left_anti")


def uninspected_receipts(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Dock receipts with a positive quantity whose lot never reached inspection."""
    t = with_scoring_log(t, cfg)
    rec = dock_receipts(t, cfg).where(F.col("qty") > 0)
    insp = inspection_lot_quantities(t, cfg).select(F.col("lot").alias("note"), "item_id")
    return rec.join(insp, ["note", "item_id"], "left_anti").select(
        "log_id", "item_id", "supplier_id", "note", "tran_date", "qty")


def lot_inspection_status(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Per (lot, item): quantity received at the dock, sent to inspection, passed and rejected."""
    m = t.movement
    received = (F.col("tran_type") == cfg.receipt_type) & (F.col("loc_id") == cfg.dock_loc)
    moved = F.col("tran_type") == cfg.transfer_type
    inspected = moved & (F.col("loc_id") == cfg.dock_loc) & (F.col("to_loc") == cfg.inspect_loc)
    passed = moved & (F.col("loc_id") == cfg.inspect_loc) & (F.col("to_loc") == cfg.pass_loc)
    rejected = moved & (F.col("loc_id") == cfg.inspect_loc) & (F.col("to_loc") == cfg.reject_loc)
    rows = (trailing_window(m, cfg, "tran_date")
            .where(has_prefix(F.col("note"), cfg.lot_prefix) & (received | inspected | passed | rejected))
            .select("log_id", "item_id", "qty",
                    lot_key(F.col("note"), cfg.lot_delimiter).alias("lot"),
                    received.alias("is_rcv"), inspected.alias("is_insp"),
                    passed.alias("is_pass"), rejected.alias("is_rej")))
    rows = distinct_entries(rows, ["log_id"])

    def total(flag: str, name: str):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("qty"))), F.lit(0)).cast(QTY_SUM).alias(name)

    return rows.groupBy("lot", "item_id").agg(
        total("is_rcv", "received_qty"), total("is_insp", "inspected_qty"),
        total("is_pass", "passed_qty"), total("is_rej", "rejected_qty"))


def order_to_stock_days(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Mean calendar days from order to dock, dock to inspection and inspection to usable stock.

    All of the log counts. A lot is followed from its earliest dock receipt to the start of its
    inspection and to its last release; lots without one of these, or without an order date, are left
    out. The earliest and latest entries are plain aggregates, so copies of an entry change nothing.
    """
    moved = F.col("tran_type") == cfg.transfer_type
    received = (F.col("tran_type") == cfg.receipt_type) & (F.col("loc_id") == cfg.dock_loc) & (F.col("qty") > 0)
    inspected = moved & (F.col("loc_id") == cfg.dock_loc) & (F.col("to_loc") == cfg.inspect_loc)
    released = moved & (F.col("loc_id") == cfg.inspect_loc) & (F.col("to_loc") == cfg.pass_loc)
    rows = t.movement.where(F.col("tran_date").isNotNull() & F.col("item_id").isNotNull()
                            & has_prefix(F.col("note"), cfg.lot_prefix) & (received | inspected | released))
    lots = rows.groupBy(lot_key(F.col("note"), cfg.lot_delimiter).alias("lot"), "item_id").agg(
        F.min(F.when(received, F.struct("tran_date", "log_id", "po_id", "po_rev"))).alias("receipt"),
        F.min(F.when(inspected, F.col("tran_date"))).alias("inspected"),
        F.max(F.when(released, F.col("tran_date"))).alias("released"))
    lots = lots.where("receipt is not null and inspected is not null and released is not null").select(
        "item_id", "receipt.po_id", "receipt.po_rev", F.col("receipt.tran_date").alias("received"), "inspected", "released")
    heads = distinct_entries(t.po_header.where("order_date is not null").select("po_id", "po_rev", "supplier_id", "order_date"),
                             ["po_id", "po_rev"])
    days = lambda a, b, name: F.avg(F.datediff(b, a)).alias(name)
    return lots.join(heads, ["po_id", "po_rev"]).groupBy("supplier_id", "item_id").agg(
        F.count("*").alias("lots"), days("order_date", "received", "delivery_days"), days("received", "inspected", "dock_days"),
        days("inspected", "released", "inspection_days"), days("order_date", "released", "total_days"))


def all_time_pass_rates(lots: DataFrame) -> DataFrame:
    """Pass rates from passed lots of any period (used by the continuous pass-rate job)."""
    return _with_rate(_rates(lots)).select("item_id", "supplier_id", "inspected", "passed",
                                           "pass_rate")

