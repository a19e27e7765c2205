"""Price factor: each supplier's latest price for a family item against its peers.

Plan: qualifying headers join inventory lines on (po_id, po_rev); copies collapse on the join's
own partitioning; a semi join keeps family items; one skew-safe aggregate picks the newest line
per (item, supplier); one aggregate per item forms min, max and exact median; one join scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.numeric import decimal_units, round_half_away
from vendorlens.functions.scoring import price_score
from vendorlens.functions.text import has_prefix
from vendorlens.operators.dedup import distinct_entries
from vendorlens.operators.filters import (
    each_window,
    family_items,
    inventory_lines,
    qualifying_orders,
    restrict_items,
)
from vendorlens.operators.stats import peer_stats, with_peer_stats
from vendorlens.sources.readers import SourceTables

PRICE_PLACES = 3
_PRICE_SCALE = float(10 ** PRICE_PLACES)


def order_lines(t: SourceTables, cfg: ScorecardConfig, windowed: bool = True) -> DataFrame:
    """Inventory lines of qualifying orders with the header's supplier and order date.

    Every qualifying revision contributes its lines. Header and line copies are removed before
    the join by hash aggregates that combine copies inside each task, so even a record copied
    many times never gathers in one task.
    """
    if windowed and t.order_lines is not None:
        return t.order_lines
    if windowed:
        heads = qualifying_orders(t.po_header, cfg)
    else:
        heads = t.po_header.where(F.col("po_status").isin(*cfg.po_statuses)
                                  & has_prefix(F.col("po_id"), *cfg.po_prefixes))
    heads = distinct_entries(heads.select(*(cfg.held if windowed else []), "po_id", "po_rev", "supplier_id", "order_date"),
                             ["po_id", "po_rev"])
    # Line values travel as one struct through deduplication, so the price and lead-time
    # factors plan the same scan and shuffle of the lines and Spark reuses it.
    values = ["item_id", "ordered_qty", "received_qty", "price"]
    lines = distinct_entries(inventory_lines(t.po_line, cfg).select(
        "po_id", "po_rev", "line_id", F.struct(*values).alias("line")),
        ["po_id", "po_rev", "line_id"])
    lines = lines.select("po_id", "po_rev", "line_id", *[F.col("line")[c].alias(c) for c in values])
    return heads.join(lines, ["po_id", "po_rev"])


def qualifying_order_lines(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """The base of price and lead-time scoring, one row per order line."""
    return order_lines(t, cfg).select(
        "po_id", "po_rev", "line_id", "supplier_id", "order_date", "item_id", "ordered_qty", "price")


def newest_line(lines: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """Per group, the line with the newest order date, ties to the greatest po_id, po_rev, line_id.

    A max over a struct is a hash aggregate with map-side partial results, so a group holding
    a large share of all lines is reduced in every task before it is shuffled.
    """
    pick = F.max(F.struct("order_date", "po_id", "po_rev", "line_id", "price", *extra))
    return lines.groupBy(*keys).agg(pick.alias("newest"))


def newest_prices(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Each supplier's latest price for each family item, rounded to 3 places, however high."""
    lines = restrict_items(order_lines(t, cfg), family_items(t.item_master, cfg))
    newest = newest_line(lines, [*cfg.held, "item_id", "supplier_id"])
    if cfg.dates:
        newest = each_window(newest).groupBy(*cfg.by, "item_id", "supplier_id").agg(F.max("newest").alias("newest"))
    return newest.select(
        *cfg.by, "item_id", "supplier_id",
        F.round(F.col("newest.price"), PRICE_PLACES).alias("price"),
        F.col("newest.order_date").alias("order_date"),
        F.col("newest.po_id").alias("po_id"),
    )


def latest_prices(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """``newest_prices`` for a table whose price column ends below 10**9; a higher one is null there."""
    return newest_prices(t, cfg).withColumn("price", F.col("price").try_cast("decimal(12,3)"))


def _benchmarks_of(t: SourceTables, cfg: ScorecardConfig, approx_accuracy: int | None = None) -> DataFrame:
    key = [*cfg.by, "item_id"]
    units = newest_prices(t, cfg).select(*key, decimal_units(F.col("price"), PRICE_PLACES).alias("u"))
    return peer_stats(units, key, "u", _PRICE_SCALE, approx_accuracy).select(
        *key, F.col("n").alias("suppliers"), F.col("min_v").alias("min_price"),
        F.col("max_v").alias("max_price"), F.col("median_v").alias("median_price"), "benchmark")


def price_benchmarks(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Per family item: supplier count, min, max, exact median and benchmark of latest prices."""
    return _benchmarks_of(t, cfg)


def approx_price_benchmarks(t: SourceTables, cfg: ScorecardConfig,
                            accuracy: int = 10000) -> DataFrame:
    """As price_benchmarks with a bounded-memory median whose rank error is below n/accuracy."""
    return _benchmarks_of(t, cfg, accuracy)


def _scored_prices(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    prices = newest_prices(t, cfg).withColumn("u", decimal_units(F.col("price"), PRICE_PLACES))
    scored = with_peer_stats(prices, [*cfg.by, "item_id"], "u", _PRICE_SCALE).withColumnsRenamed(
        {"min_v": "min_price", "max_v": "max_price", "median_v": "median_price"})
    p = F.col("price").cast("double")
    return scored.withColumn("price_score",
                             round_half_away(price_score(p, F.col("benchmark")), PRICE_PLACES))


def price_scorecard(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Price score per (family item, supplier) over the trailing window, to 3 places."""
    return _scored_prices(t, cfg).select(*cfg.by, "item_id", "supplier_id", "price_score")


def price_details(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Price score with the price and the item's peer statistics behind it."""
    return _scored_prices(t, cfg).select(
        "item_id", "supplier_id", "price_score", F.col("price").cast("double").alias("price"),
        F.col("min_price").alias("price_min"), F.col("max_price").alias("price_max"),
        F.col("median_price").alias("price_median"), F.col("benchmark").alias("price_benchmark"))


def sole_source_items(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Family items with exactly one identified supplier in the window."""
    prices = latest_prices(t, cfg).where(F.col("supplier_id").isNotNull())
    return (prices.groupBy("item_id")
            .agg(F.count("*").alias("n"), F.min(F.struct("supplier_id", "price")).alias("only"))
            .where(F.col("n") == 1)
            .select("item_id", F.col("only.supplier_id").alias("supplier_id"),
                    F.col("only.price").alias("price")))


def price_history_monthly(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Per supplier, item and calendar month of all qualifying orders: line count, price range
    and the price of the newest line. No date window.
    """
    lines = order_lines(t, cfg, windowed=False).where(
        F.col("price").isNotNull() & F.col("order_date").isNotNull()
        & F.col("supplier_id").isNotNull() & F.col("item_id").isNotNull())
    lines = lines.withColumn("month", F.trunc("order_date", "month"))
    pick = F.max(F.struct("order_date", "po_id", "po_rev", "line_id", "price"))
    return (lines.groupBy("supplier_id", "item_id", "month")
            .agg(F.count("*").alias("lines"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), pick.alias("newest"))
            .select("supplier_id", "item_id", "month", "lines", "min_price", "max_price",
                    F.col("newest.price").alias("last_price")))


def spend(quantity: str = "ordered_qty", price: str = "price") -> Column:
    """Sum of quantity times price over a group, as a double; null without a line that has both.

    No decimal holds every product with all its places, so the whole and the broken part of the
    price are multiplied and summed apart; both sums are exact.
    """
    whole = F.floor(price)
    units = F.sum(F.col(quantity) * whole)
    rest = F.sum(F.col(quantity) * (F.col(price) - whole).cast("decimal(7,6)"))
    exact = units.try_cast("decimal(37,12)") + rest.try_cast("decimal(37,12)")
    return F.coalesce(exact.cast("double"), units.cast("double") + rest.cast("double"))


def paid_lines(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """The window's lines of family items that have a quantity and a price.

    Only lines of an order's last revision count, whatever its status, so that no revised order
    is paid for twice.
    """
    last = t.po_header.groupBy("po_id").agg(F.max("po_rev").alias("po_rev"))
    lines = restrict_items(order_lines(t, cfg), family_items(t.item_master, cfg))
    return (lines.join(last, ["po_id", "po_rev"], "left_semi")
            .where(F.col("ordered_qty").isNotNull() & F.col("price").isNotNull()))


def benchmark_overspend(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """What each supplier's orders of a family item cost above the peer benchmark, in money.

    Covers :func:`paid_lines`. A saving is negative; an item without a benchmark has no overspend.
    """
    sums = (paid_lines(t, cfg).groupBy("item_id", "supplier_id")
            .agg(F.sum("ordered_qty").cast("decimal(30,6)").alias("quantity"), spend().alias("spend")))
    over = F.col("spend") - F.col("quantity").cast("double") * F.col("benchmark")
    return (sums.join(price_benchmarks(t, cfg).select("item_id", "benchmark"), "item_id", "left")
            .select("item_id", "supplier_id", "quantity", "spend", "benchmark", round_half_away(over, 6).alias("overspend")))


def supplier_loss_impact(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """What losing each supplier would mean: items nobody else sells, and the cost of buying the rest elsewhere.

    Covers :func:`paid_lines`. The alternative for an item is the lowest latest price of another
    supplier: the item's lowest, or for the supplier that asks it, the lowest of all others.
    """
    offers = latest_prices(t, cfg).where("supplier_id is not null and price is not null").select("item_id", "supplier_id", "price")
    lowest = offers.groupBy("item_id").agg(F.min(F.struct("price", "supplier_id")).alias("lowest"))
    ranked = (offers.join(lowest, "item_id").groupBy("item_id", "lowest")
              .agg(F.min(F.when(F.col("supplier_id") != F.col("lowest.supplier_id"), F.col("price"))).alias("next")))
    other = F.when(F.col("supplier_id") == F.col("lowest.supplier_id"), F.col("next")).otherwise(F.col("lowest.price"))
    lines = (paid_lines(t, cfg).where("supplier_id is not null").join(ranked, "item_id", "left").withColumn("other", other)
             .withColumns({"sole_item": F.when(F.col("other").isNull(), F.col("item_id")),
                           "sole_price": F.when(F.col("other").isNull(), F.col("price")),
                           "open_price": F.when(F.col("other").isNotNull(), F.col("price"))}))
    sums = lines.groupBy("supplier_id").agg(
        F.count_distinct("item_id").alias("items"), F.count_distinct("sole_item").alias("sole_items"), spend().alias("spend"),
        spend(price="sole_price").alias("sole_spend"), (spend(price="other") - spend(price="open_price")).alias("switch_cost"))
    return sums.select("supplier_id", "items", "sole_items", round_half_away(F.col("spend"), 6).alias("spend"),
                       round_half_away(F.coalesce("sole_spend", F.lit(0.0)), 6).alias("sole_spend"),
                       round_half_away(F.col("switch_cost"), 6).alias("switch_cost"))


def price_anomalies(t: SourceTables, cfg: ScorecardConfig, limit: float = 5.0, least_spread: float = 0.02,
                    accuracy: int = 1000) -> DataFrame:
    """Ordered prices that are unusual for how much the item's prices vary.

    Covers the priced lines of all qualifying orders (no window). An item's spread is the median
    distance of its log prices from their median, scaled to a standard deviation and at least
    ``least_spread``. ``reason`` names the first rule that a line breaks:

    * ``not_positive``: the price is zero or less;
    * ``off_item_level``: it is over ``limit`` spreads from the item's median price;
    * ``jump``: it is over ``limit`` spreads from what the same supplier asked for the item, in
      the median, in its previous month with orders.

    All references are aggregates (percentile sketches per item, one row per supplier, item and
    month), so a hot item or supplier never gathers its lines in one task.
    """
    lines = order_lines(t, cfg, windowed=False).where(F.col("price").isNotNull() & F.col("item_id").isNotNull())
    lines = lines.withColumn("log_price", F.when(F.col("price") > 0, F.ln(F.col("price").cast("double"))))
    lines = lines.withColumn("month", F.trunc("order_date", "month"))
    median = lambda c: F.percentile_approx(c, 0.5, accuracy)
    level = lines.groupBy("item_id").agg(median("log_price").alias("level"))
    lines = lines.join(level, "item_id")
    spread = lines.groupBy("item_id").agg(
        F.greatest(1.4826 * median(F.abs(F.col("log_price") - F.col("level"))), F.lit(least_spread)).alias("spread"))
    by_month = Window.partitionBy("supplier_id", "item_id").orderBy("month")
    before = (lines.where("month is not null").groupBy("supplier_id", "item_id", "month").agg(median("log_price").alias("asked"))
              .withColumn("asked", F.lag("asked").over(by_month)))
    found = (lines.join(spread, "item_id").join(before, ["supplier_id", "item_id", "month"], "left")
             .withColumn("item_deviation", (F.col("log_price") - F.col("level")) / F.col("spread"))
             .withColumn("jump", (F.col("log_price") - F.col("asked")) / F.col("spread")))
    reason = (F.when(F.col("price") <= 0, "not_positive").when(F.abs("item_deviation") > limit, "off_item_level")
              .when(F.abs("jump") > limit, "jump"))
    return found.withColumn("reason", reason).where("reason is not null").select(
        "po_id", "po_rev", "line_id", "supplier_id", "item_id", "order_date", "price", F.exp("level").alias("item_median"),
        "spread", "item_deviation", F.exp("asked").alias("previous_median"), "jump", "reason")
