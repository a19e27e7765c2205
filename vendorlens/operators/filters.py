"""Row selections of the scoring rules.

Each filter is a plain predicate on stored columns, so Catalyst pushes it into the Parquet
scan (``PushedFilters``) and only matching row groups are decoded.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.text import has_prefix, has_suffix


def trailing_window(df: DataFrame, cfg: ScorecardConfig, day: str, entered: str | None = None) -> DataFrame:
    """Rows whose ``day`` lies in the trailing window, which ``cfg`` may close at the reporting date.

    With several reporting dates, ``windows`` lists those whose windows hold the row; rows that carry
    it already went through here. ``entered`` names the time a row was keyed in.
    """
    if "windows" in df.columns:
        return df
    day = F.col(day)

    def holds(end):
        inside = day > F.date_sub(end, cfg.lookback_days)
        if cfg.known_only:
            inside &= day <= end
        if cfg.entered_only and entered:
            inside &= F.unix_date(end) >= F.floor(F.unix_seconds(entered) / 86400)
        return inside

    if not cfg.dates:
        return df.where(holds(F.lit(cfg.as_of)))
    span = day > F.lit(cfg.with_as_of(cfg.dates[0]).window_start)
    if cfg.known_only:
        span &= day <= F.lit(cfg.dates[-1])
    ends = F.array(*map(F.lit, cfg.dates))
    return df.where(span).withColumn("windows", F.filter(ends, holds)).where(F.size("windows") > 0)


def each_window(df: DataFrame) -> DataFrame:
    """One row for each window that holds a row, told by ``as_of``.

    To be called where rows are grouped next: until then they are shuffled and joined once, not once a window.
    """
    return df.select("*", F.explode("windows").alias("as_of")).drop("windows") if "windows" in df.columns else df


def join_in_window(df: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Inner join of rows that lie in the same window."""
    if "windows" not in df.columns:
        return df.join(other, on)
    both = df.join(other.withColumnRenamed("windows", "_windows"), on)
    return both.withColumn("windows", F.array_intersect("windows", "_windows")).drop("_windows").where(F.size("windows") > 0)


def qualifying_orders(headers: DataFrame, cfg: ScorecardConfig) -> DataFrame:
    """Regular orders (``PMS`` prefix), open or partly received, ordered in the window."""
    return trailing_window(headers.where(
        F.col("po_status").isin(*cfg.po_statuses) & has_prefix(F.col("po_id"), *cfg.po_prefixes)), cfg, "order_date")


def inventory_lines(lines: DataFrame, cfg: ScorecardConfig) -> DataFrame:
    """Inventory lines that are open or received."""
    return lines.where(
        (F.col("line_type") == cfg.line_type) & F.col("line_status").isin(*cfg.line_statuses)
    )


def active_items(items: DataFrame, cfg: ScorecardConfig) -> DataFrame:
    """Active stock parts and assemblies."""
    return items.where(
        F.col("item_type").isin(*cfg.item_types) & (F.col("item_status") == cfg.item_status)
    )


def family_items(items: DataFrame, cfg: ScorecardConfig) -> DataFrame:
    """Active items of the scored product family (description ends with the family code)."""
    return active_items(items, cfg).where(has_suffix(F.col("description"), cfg.family_suffix))


def receipts(movements: DataFrame, cfg: ScorecardConfig) -> DataFrame:
    """Receipt transactions in the window, at any location and of either sign."""
    return trailing_window(movements.where(F.col("tran_type") == cfg.receipt_type), cfg, "tran_date", "entered_at")


def dock_receipts(movements: DataFrame, cfg: ScorecardConfig) -> DataFrame:
    """Receipts at the receiving dock that carry a lot number in the note."""
    return receipts(movements, cfg).where(
        (F.col("loc_id") == cfg.dock_loc) & has_prefix(F.col("note"), cfg.lot_prefix)
    )


def transfers(movements: DataFrame, from_loc: str, to_loc: str, cfg: ScorecardConfig) -> DataFrame:
    """Stock transfers from ``from_loc`` to ``to_loc`` in the window."""
    return trailing_window(movements.where(
        (F.col("tran_type") == cfg.transfer_type)
        & (F.col("loc_id") == from_loc)
        & (F.col("to_loc") == to_loc)), cfg, "tran_date", "entered_at")


def returned_items(tracked: DataFrame, qty: str = "received_qty") -> DataFrame:
    """Distinct (po_id, item_id) pairs with a receipt below zero, and with several windows, those that hold one."""
    below = tracked.where(F.col(qty) < 0)
    if "windows" in tracked.columns:
        return below.groupBy("po_id", "item_id").agg(F.flatten(F.collect_set("windows")).alias("_returned"))
    return below.select("po_id", "item_id").distinct()


def exclude_returns(tracked: DataFrame, returned: DataFrame) -> DataFrame:
    """Drop every row of an (po_id, item_id) pair listed in ``returned``, from the windows listed there."""
    if "windows" in tracked.columns:
        left = F.when(F.col("_returned").isNull(), F.col("windows")).otherwise(F.array_except("windows", "_returned"))
        return (tracked.join(returned, ["po_id", "item_id"], "left").withColumn("windows", left).drop("_returned")
                .where(F.size("windows") > 0))
    return tracked.join(returned, ["po_id", "item_id"], "left_anti")


def restrict_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """Keep rows whose item is in ``items``; a semi join, so item rows never multiply rows."""
    return df.join(items.select("item_id"), "item_id", "left_semi")


def scoring_log(movements: DataFrame, cfg: ScorecardConfig) -> DataFrame:
    """The log entries any factor reads, one per log id: window receipts and the two
    inspection transfers (dock to inspection, inspection to passed).

    Built once per scorecard, this slice is scanned and deduplicated a single time; every
    factor filters it further, without removing copies again.
    """
    route = (((F.col("loc_id") == cfg.dock_loc) & (F.col("to_loc") == cfg.inspect_loc))
             | ((F.col("loc_id") == cfg.inspect_loc) & (F.col("to_loc") == cfg.pass_loc)))
    wanted = (F.col("tran_type") == cfg.receipt_type) | ((F.col("tran_type") == cfg.transfer_type) & route)
    cols = ["tran_date", "tran_type", "item_id", "qty", "loc_id", "to_loc", "supplier_id", "po_id",
            "note"]
    # The columns travel as one struct through the deduplicating aggregate, so every factor
    # consumes the same projection and the scan and its shuffle are planned once and reused.
    if cfg.entered_only:
        cols.append("entered_at")
    if not cfg.dates:
        movements = trailing_window(movements, cfg, "tran_date", "entered_at")
    rows = movements.where(wanted).select("log_id", F.struct(*cols).alias("entry"))
    rows = rows.dropDuplicates(["log_id"]).select("log_id", *[F.col("entry")[c].alias(c) for c in cols])
    return trailing_window(rows, cfg, "tran_date", "entered_at") if cfg.dates else rows


def with_scoring_log(t, cfg: ScorecardConfig):
    """``t`` with its stock log replaced by the shared deduplicated slice (applied once)."""
    if t.log_sliced:
        return t
    return replace(t, movement=scoring_log(t.movement, cfg), log_sliced=True)
