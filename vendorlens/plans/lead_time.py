"""Lead-time factor: how punctually each supplier delivers each item.

Plan: qualifying order lines roll up per (po_id, order_date, supplier_id, item_id); receipts in
the window join those totals on (po_id, item_id), revision ignored; every receipt of an
(order, item) with a return is dropped; each receipt earns timeliness points weighted by its
share of the ordered quantity; the points are summed per order and averaged per pair.

Receipt scores are summed as whole 10**-9 units, so totals do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.dates import lead_days
from vendorlens.functions.numeric import to_units, trunc_long
from vendorlens.functions.scoring import lead_deviation, receipt_score, timeliness_points
from vendorlens.operators.dedup import distinct_entries, log_entries
from vendorlens.operators.filters import (
    each_window,
    exclude_returns,
    family_items,
    join_in_window,
    receipts,
    restrict_items,
    returned_items,
)
from vendorlens.plans.price import order_lines
from vendorlens.sources.readers import SourceTables

SCORE_PLACES = 9
_SCORE_SCALE = float(10 ** SCORE_PLACES)
ORDER_KEY = ["po_id", "order_date", "supplier_id", "item_id"]


def po_item_totals(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Ordered and received totals (truncated to integers) and mean line price per order total."""
    return (order_lines(t, cfg).groupBy(*cfg.held, *ORDER_KEY)
            .agg(trunc_long(F.sum("ordered_qty")).alias("ordered"),
                 trunc_long(F.sum("received_qty")).alias("received"),
                 F.avg("price").alias("avg_price")))


def window_receipts(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Receipt entries in the window, one per log entry, with the columns the plan needs."""
    return log_entries(t, receipts(t.movement, cfg).select(
        *cfg.held, "log_id", "po_id", "item_id", "tran_date", "qty"))


def matched_receipts(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Each receipt paired with every order total of its (po_id, item_id), revision ignored."""
    joined = join_in_window(window_receipts(t, cfg), po_item_totals(t, cfg), ["po_id", "item_id"])
    return joined.select(
        *cfg.held, "log_id", "po_id", "order_date", "supplier_id", "item_id", "ordered",
        F.col("tran_date").alias("received_date"),
        trunc_long(F.col("qty")).alias("received_qty"),
        lead_days(F.col("tran_date"), F.col("order_date")).alias("lead_days"))


def returned_po_items(t: SourceTables, cfg: ScorecardConfig, matched: DataFrame | None = None) -> DataFrame:
    """(po_id, item_id) pairs with a receipt below zero after truncation, with the returned sum."""
    m = matched_receipts(t, cfg) if matched is None else matched
    neg = m.where(F.col("received_qty") < 0).select("po_id", "item_id", "log_id", "received_qty")
    return (distinct_entries(neg, ["po_id", "item_id", "log_id"])
            .groupBy("po_id", "item_id").agg(F.sum("received_qty").alias("returned_qty")))


def _scored_receipts(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    # Every receipt of an (order, item) with a return is dropped. The return keys come from the
    # deduplicated receipts themselves (a return of a pair without an order total has nothing
    # to drop) as one partially aggregated row per pair, and the anti join runs on the matched
    # receipts' own (po_id, item_id) partitioning, which adaptive execution can split when
    # one order and item is very large.
    returns = returned_items(window_receipts(t, cfg).withColumn("received_qty", trunc_long(F.col("qty"))))
    kept = exclude_returns(matched_receipts(t, cfg), returns)
    z = lead_deviation(F.col("lead_days"), cfg.target_days, cfg.lead_step)
    return kept.withColumns({
        "points": timeliness_points(z),
        "score": receipt_score(z, F.col("received_qty"), F.col("ordered")),
    })


def receipt_lead_scores(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Timeliness points and quantity-weighted score of every receipt of a non-returned order."""
    return _scored_receipts(t, cfg).select(
        "log_id", "order_date", "supplier_id", "po_id", "item_id", "lead_days", "points", "score")


def _po_units(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    scored = _scored_receipts(t, cfg).withColumn("u", to_units(F.col("score"), SCORE_PLACES))
    return (each_window(scored).groupBy(*cfg.by, "po_id", "supplier_id", "item_id")
            .agg(F.count("*").alias("receipts"), F.sum("u").alias("po_units")))


def po_lead_scores(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Sum of receipt scores per (po_id, supplier_id, item_id), for all items."""
    return _po_units(t, cfg).select(
        "po_id", "supplier_id", "item_id", "receipts",
        (F.col("po_units").cast("double") / F.lit(_SCORE_SCALE)).alias("po_score"))


def _pair_units(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    # grouped before the items are restricted, so that an item with many orders is combined in
    # every task and never shuffled to one place by its own id
    pairs = _po_units(t, cfg).groupBy(*cfg.by, "item_id", "supplier_id").agg(
        F.sum("po_units").cast("double").alias("units"), F.count("po_units").alias("orders"))
    return restrict_items(pairs, family_items(t.item_master, cfg))


def lead_time_scorecard(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Mean order score per (family item, supplier); every order counts equally."""
    pairs = _pair_units(t, cfg)
    score = F.try_divide(F.col("units"), F.col("orders")) / F.lit(_SCORE_SCALE)
    return pairs.select(*cfg.by, "item_id", "supplier_id", score.alias("lead_time_score"))


def lead_time_details(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Lead-time score with the number of orders behind it."""
    pairs = _pair_units(t, cfg)
    score = F.try_divide(F.col("units"), F.col("orders")) / F.lit(_SCORE_SCALE)
    return pairs.select("item_id", "supplier_id", score.alias("lead_time_score"),
                        F.col("orders").alias("po_count"))


def lead_day_distribution(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Per (supplier, item): receipt count, min, max and mean lead days, share on standard."""
    m = matched_receipts(t, cfg).where(F.col("received_qty") > 0)
    on_time = F.when(F.col("lead_days") <= cfg.target_days, 1).otherwise(0)
    return (m.groupBy("supplier_id", "item_id")
            .agg(F.count("*").alias("receipts"), F.min("lead_days").alias("min_days"),
                 F.max("lead_days").alias("max_days"),
                 (F.sum("lead_days") / F.count("lead_days")).alias("mean_days"),
                 (F.sum(on_time) / F.count("*")).alias("on_standard_share")))


def delivery_fill_rates(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Received quantity in the window against the ordered total of each order total."""
    totals = po_item_totals(t, cfg)
    got = (matched_receipts(t, cfg).groupBy(*ORDER_KEY)
           .agg(F.sum("received_qty").alias("received_in_window")))
    out = totals.join(got, [totals[c].eqNullSafe(got[c]) for c in ORDER_KEY], "left").select(
        *[totals[c] for c in ORDER_KEY], totals["ordered"],
        F.coalesce(got["received_in_window"], F.lit(0)).cast("long").alias("received_in_window"))
    return out.withColumn("fill_rate", F.try_divide(F.col("received_in_window"), F.col("ordered")))


def unreceived_order_items(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Order totals with no receipt in the window: invisible to the lead-time score."""
    totals = po_item_totals(t, cfg)
    seen = window_receipts(t, cfg).select("po_id", "item_id").distinct()
    return totals.join(seen, ["po_id", "item_id"], "left_anti").select(*ORDER_KEY, "ordered")


def return_rates(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Per (supplier, item): received, returned and their ratio over window receipts."""
    rec = receipts(t.movement, cfg).where(
        F.col("supplier_id").isNotNull() & F.col("item_id").isNotNull()
    ).select("log_id", "supplier_id", "item_id", "qty")
    rec = distinct_entries(rec, ["log_id"])
    q = F.col("qty")
    out = rec.groupBy("supplier_id", "item_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("decimal(30,6)").alias("received"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("decimal(30,6)").alias("returned"))
    return out.withColumn("return_rate", F.try_divide(F.col("returned").cast("double"),
                                                      F.col("received").cast("double")))


def approx_lead_day_quantiles(t: SourceTables, cfg: ScorecardConfig,
                              accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of lead days per supplier from a mergeable quantile sketch.

    The sketch keeps at most about ``accuracy`` entries per supplier and per task, so a supplier
    with a third of all receipts is summarized without gathering its rows; the rank error is
    below ``n / accuracy``. Each reported value is one of the supplier's lead days.
    """
    m = matched_receipts(t, cfg).where(
        (F.col("received_qty") > 0) & F.col("supplier_id").isNotNull())
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    return (m.groupBy("supplier_id").agg(F.count("*").alias("receipts"), q.alias("q"))
            .select("supplier_id", "receipts", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days")))
