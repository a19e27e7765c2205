"""Forecasts from delivery and inspection history.

All estimates use the same partial-pooling rule: a (supplier, item) mean is shrunk toward a
prior built from the item's and the supplier's own means, which are in turn shrunk toward the
overall mean; ``prior_weight`` is the number of pseudo-observations each prior is worth. A pair
with long history keeps its own mean, a new pair inherits its item and supplier levels.

Every statistic is an aggregate with map-side partial results and the levels meet through
equi-joins on item or supplier; the overall mean is a scalar subquery. No group is gathered.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.text import has_prefix, lot_key
from vendorlens.operators.dedup import distinct_entries
from vendorlens.operators.filters import active_items, inventory_lines, receipts, restrict_items
from vendorlens.plans import scorecard
from vendorlens.plans.backlog import open_order_backlog
from vendorlens.plans.ingest import current_revisions
from vendorlens.plans.price import order_lines
from vendorlens.sources.readers import SourceTables
from vendorlens.sources.sinks import ensure_checkpoint_dir

# Header statuses whose orders carry delivery history: open, partly received, closed.
HISTORY_STATUSES = (1, 2, 3)


def delivery_history(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """One row per delivered (order, item) up to ``as_of``: supplier, order date and the lead
    days to its first positive receipt."""
    heads = distinct_entries(
        t.po_header.where(F.col("po_status").isin(*HISTORY_STATUSES)
                          & has_prefix(F.col("po_id"), *cfg.po_prefixes)
                          & (F.col("order_date") <= F.lit(cfg.as_of))
                          & F.col("supplier_id").isNotNull())
        .select("po_id", "po_rev", "supplier_id", "order_date"), ["po_id", "po_rev"])
    lines = inventory_lines(t.po_line, cfg.with_as_of(cfg.as_of)).where(
        F.col("item_id").isNotNull()).select("po_id", "po_rev", "item_id")
    ordered = heads.join(lines, ["po_id", "po_rev"]).select(
        "po_id", "item_id", "supplier_id", "order_date").distinct()
    first = (t.movement.where((F.col("tran_type") == cfg.receipt_type) & (F.col("qty") > 0)
                              & (F.col("tran_date") <= F.lit(cfg.as_of)))
             .groupBy("po_id", "item_id").agg(F.min("tran_date").alias("received")))
    return ordered.join(first, ["po_id", "item_id"]).select(
        "po_id", "item_id", "supplier_id", "order_date",
        F.datediff("received", "order_date").alias("lead_days"))


def _pooled(history: DataFrame, value: Column, k: float) -> tuple[DataFrame, DataFrame, DataFrame, Column]:
    """Pair, item and supplier sums of ``value`` and the overall mean (a scalar subquery)."""
    h = history.withColumn("_v", value.cast("double"))
    overall = h.agg(F.avg("_v")).scalar()
    pair = h.groupBy("supplier_id", "item_id").agg(F.sum("_v").alias("s_pair"),
                                                   F.count("_v").alias("n_pair"))
    item = pair.groupBy("item_id").agg(F.sum("s_pair").alias("s_item"),
                                       F.sum("n_pair").alias("n_item"))
    sup = pair.groupBy("supplier_id").agg(F.sum("s_pair").alias("s_sup"),
                                          F.sum("n_pair").alias("n_sup"))
    return pair, item, sup, overall


def pooled_estimate(rows: DataFrame, history: DataFrame, value: Column, k: float,
              low: float | None = None, high: float | None = None) -> DataFrame:
    """Attach the pooled estimate ``estimate`` and ``history_count`` to rows keyed by
    (supplier_id, item_id)."""
    pair, item, sup, g = _pooled(history, value, k)
    kk = F.lit(float(k))
    out = (rows.join(pair, ["supplier_id", "item_id"], "left")
           .join(item, "item_id", "left").join(sup, "supplier_id", "left"))
    m_item = (F.coalesce("s_item", F.lit(0.0)) + kk * g) / (F.coalesce("n_item", F.lit(0)) + kk)
    m_sup = (F.coalesce("s_sup", F.lit(0.0)) + kk * g) / (F.coalesce("n_sup", F.lit(0)) + kk)
    prior = m_item + m_sup - g
    if low is not None:
        prior = F.greatest(F.lit(low), prior)
    if high is not None:
        prior = F.least(F.lit(high), prior)
    est = (F.coalesce("s_pair", F.lit(0.0)) + kk * prior) / (F.coalesce("n_pair", F.lit(0)) + kk)
    basis = (F.when(F.col("n_pair").isNotNull(), "supplier_item")
             .when(F.col("n_item").isNotNull() | F.col("n_sup").isNotNull(), "item_or_supplier")
             .otherwise("overall"))
    return out.withColumns({"estimate": est, "history_count": F.coalesce("n_pair", F.lit(0)),
                            "basis": basis}).drop("s_pair", "n_pair", "s_item", "n_item",
                                                  "s_sup", "n_sup")


def open_order_lines(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Open inventory lines (line status 1) of the window's orders with something outstanding.

    Only the current revision of an order counts, and lines whose order has received the item
    in full are left out.
    """
    owed = open_order_backlog(t, cfg).select("po_id", "item_id")
    current = current_revisions(distinct_entries(t.po_header, ["po_id", "po_rev"])).select("po_id", "po_rev")
    lines = order_lines(t, cfg).where(F.col("supplier_id").isNotNull())
    return lines.join(owed, ["po_id", "item_id"], "left_semi").join(current, ["po_id", "po_rev"], "left_semi").join(t.po_line.where(F.col("line_status") == 1).select("po_id", "po_rev", "line_id").distinct(),
           ["po_id", "po_rev", "line_id"], "left_semi").select(
        "po_id", "po_rev", "line_id", "supplier_id", "item_id", "order_date", "ordered_qty")


def _longer(history: DataFrame, waiting: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per ``keys`` and day count in ``waiting``: orders, lead days and late orders of longer history.

    Adds ``n_<name>``, ``days_<name>`` and ``late_<name>``. History is counted by lead days first, so
    what is put in order per key is at most one row per day count.
    """
    counted = history.groupBy(*keys, F.col("lead_days").alias("waited")).agg(
        F.count("*").alias("n"), F.sum("lead_days").alias("days"), F.sum("late").alias("late"), F.lit(False).alias("asked"))
    asked = waiting.select(*keys, "waited").distinct().select(
        *keys, "waited", *(F.lit(0).cast("long").alias(c) for c in ("n", "days", "late")), F.lit(True).alias("asked"))
    longer = Window.partitionBy(*keys or [F.lit(0)]).orderBy(F.desc("waited")).rangeBetween(Window.unboundedPreceding, -1)
    return (counted.unionByName(asked)
            .select(*keys, "waited", "asked", *(F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_{name}")
                                                for c in ("n", "days", "late")))
            .where("asked").drop("asked"))


def outlook(lines: DataFrame, history: DataFrame, cfg: ScorecardConfig, prior_weight: float) -> DataFrame:
    """Add ``lead_days``, ``late_share``, ``history_count`` and ``basis`` to open order lines.

    A line that has waited some days is compared only with orders that took longer than that. Their
    means are pooled as in :func:`pooled_estimate`. Where no order took longer, a line is expected on
    the next day.
    """
    waited = F.greatest(F.lit(-1), F.datediff(F.lit(cfg.as_of), F.col("order_date")))
    out = lines.withColumn("waited", waited)
    history = history.withColumn("late", (F.col("lead_days") > F.lit(cfg.target_days)).cast("long"))
    levels = {"pair": ["supplier_id", "item_id"], "item": ["item_id"], "supplier": ["supplier_id"], "all": []}
    for name, keys in levels.items():
        out = out.join(_longer(history, out, keys, name), [*keys, "waited"], "left")
    k, soonest = F.lit(float(prior_weight)), F.col("waited") + 1

    def pooled(what: str, unknown: Column, low: Column, high: Column | None = None) -> Column:
        overall = F.coalesce(F.try_divide(f"{what}_all", "n_all"), unknown)
        level = lambda name, prior: (F.col(f"{what}_{name}") + k * prior) / (F.col(f"n_{name}") + k)
        prior = F.greatest(low, level("item", overall) + level("supplier", overall) - overall)
        return level("pair", prior if high is None else F.least(high, prior))

    late_next_day = (soonest > cfg.target_days).cast("double")
    basis = (F.when(F.col("n_pair") > 0, "supplier_item")
             .when((F.col("n_item") > 0) | (F.col("n_supplier") > 0), "item_or_supplier").otherwise("overall"))
    return out.withColumns({
        "lead_days": pooled("days", soonest.cast("double"), soonest.cast("double")),
        "late_share": pooled("late", late_next_day, late_next_day, F.lit(1.0)),
        "history_count": F.col("n_pair"), "basis": basis})


def lead_time_forecast(t: SourceTables, cfg: ScorecardConfig, prior_weight: float = 5.0) -> DataFrame:
    """Predicted lead days and receipt date of every open order line, always after ``as_of``."""
    est = outlook(open_order_lines(t, cfg), delivery_history(t, cfg), cfg, prior_weight)
    return est.select(
        "po_id", "po_rev", "line_id", "supplier_id", "item_id", "order_date",
        F.col("lead_days").alias("predicted_lead_days"),
        F.date_add("order_date", F.round("lead_days").cast("int")).alias("expected_receipt_date"),
        F.col("history_count").alias("history_orders"), "basis")


def late_delivery_risk(t: SourceTables, cfg: ScorecardConfig, prior_weight: float = 5.0) -> DataFrame:
    """Probability that each open order line arrives after the lead-time standard.

    It rises with the days waited, and a line that has waited for the standard already is certainly late.
    """
    est = outlook(open_order_lines(t, cfg), delivery_history(t, cfg), cfg, prior_weight)
    return est.select(
        "po_id", "po_rev", "line_id", "supplier_id", "item_id", "order_date",
        F.col("late_share").alias("late_probability"),
        F.col("history_count").alias("history_orders"), "basis")


def lot_history(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Per received lot with a decision up to ``as_of``: supplier, item, inspected and passed
    quantity, the passed share (0 for a fully rejected lot) and the receipt date."""
    m = t.movement.where((F.col("tran_date") <= F.lit(cfg.as_of))
                         & has_prefix(F.col("note"), cfg.lot_prefix))
    rows = distinct_entries(m.select("log_id", "tran_type", "loc_id", "to_loc", "item_id", "qty",
                                     "note", "supplier_id", "tran_date"), ["log_id"])
    rows = rows.withColumn("lot", lot_key(F.col("note"), cfg.lot_delimiter))
    moved = F.col("tran_type") == cfg.transfer_type
    insp = moved & (F.col("loc_id") == cfg.dock_loc) & (F.col("to_loc") == cfg.inspect_loc)
    passed = moved & (F.col("loc_id") == cfg.inspect_loc) & (F.col("to_loc") == cfg.pass_loc)
    decided = moved & (F.col("loc_id") == cfg.inspect_loc) & F.col("to_loc").isin(
        cfg.pass_loc, cfg.reject_loc)
    recv = (F.col("tran_type") == cfg.receipt_type) & (F.col("loc_id") == cfg.dock_loc)
    lots = rows.groupBy("lot", "item_id").agg(
        F.sum(F.when(insp, F.col("qty"))).alias("inspected"),
        F.sum(F.when(passed, F.col("qty"))).alias("passed"),
        F.max(decided.cast("int")).alias("decided"),
        F.min(F.when(recv, F.struct("tran_date", "supplier_id"))).alias("receipt"))
    lots = lots.where((F.col("decided") == 1) & (F.col("inspected") > 0)
                      & F.col("receipt.supplier_id").isNotNull())
    share = F.least(F.lit(1.0), F.coalesce(F.col("passed"), F.lit(0)).cast("double")
                    / F.col("inspected").cast("double"))
    return lots.select("lot", "item_id", F.col("receipt.supplier_id").alias("supplier_id"),
                       F.col("receipt.tran_date").alias("received"), "inspected",
                       F.coalesce("passed", F.lit(0)).alias("passed"), share.alias("pass_share"))


def pending_lots(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Dock receipts of the trailing window, up to ``as_of``, whose lot has no pass or reject
    decision yet."""
    m = t.movement.where((F.col("tran_date") <= F.lit(cfg.as_of))
                         & has_prefix(F.col("note"), cfg.lot_prefix))
    rec = distinct_entries(receipts(m, cfg).where((F.col("loc_id") == cfg.dock_loc) & (F.col("qty") > 0)
                                   & F.col("supplier_id").isNotNull())
                           .select("log_id", "item_id", "supplier_id", "note", "qty", "tran_date"),
                           ["log_id"])
    decided = (m.where((F.col("tran_type") == cfg.transfer_type)
                       & (F.col("loc_id") == cfg.inspect_loc)
                       & F.col("to_loc").isin(cfg.pass_loc, cfg.reject_loc))
               .select(lot_key(F.col("note"), cfg.lot_delimiter).alias("lot"), "item_id").distinct())
    rec = rec.withColumn("lot", lot_key(F.col("note"), cfg.lot_delimiter))
    return rec.join(decided, ["lot", "item_id"], "left_anti")


def lot_pass_forecast(t: SourceTables, cfg: ScorecardConfig, prior_weight: float = 3.0,
                      history: DataFrame | None = None, lots: DataFrame | None = None) -> DataFrame:
    """Predicted passed share and passed quantity of each lot still waiting for inspection.

    Active items only, as in the inspection flow. Unlike the pass-rate score, the history counts
    fully rejected lots as a share of 0.
    """
    active = active_items(t.item_master, cfg)
    hist = restrict_items(lot_history(t, cfg), active) if history is None else history
    todo = restrict_items(pending_lots(t, cfg), active) if lots is None else lots
    est = pooled_estimate(todo, hist, F.col("pass_share"), prior_weight, low=0.0, high=1.0)
    return est.select(
        "log_id", "lot", "item_id", "supplier_id", F.col("qty").alias("received_qty"),
        F.col("estimate").alias("predicted_pass_share"),
        (F.col("qty").cast("double") * F.col("estimate")).alias("expected_passed_qty"),
        F.col("history_count").alias("history_lots"), "basis")


def supplier_profiles(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Per supplier: scored items and the mean of each factor score over them."""
    card = scorecard.three_factor_scorecard(t, cfg)
    return card.groupBy("supplier_id").agg(
        F.count("*").alias("items"), F.avg("price_score").alias("mean_price_score"),
        F.avg("lead_time_score").alias("mean_lead_time_score"),
        F.avg("pass_rate_score").alias("mean_pass_rate_score"))


def supplier_segments(t: SourceTables, cfg: ScorecardConfig, k: int = 3, seed: int = 7) -> DataFrame:
    """Suppliers clustered by standardized factor profiles with k-means.

    Segments are numbered by the mean of their members' three factor means, best first.
    """
    cols = ["mean_price_score", "mean_lead_time_score", "mean_pass_rate_score"]
    # Fitting and assigning read the profiles several times; materialize them once in the
    # shared checkpoint folder instead of recomputing the scorecard for each pass.
    ensure_checkpoint_dir(t.po_header.sparkSession)
    prof = supplier_profiles(t, cfg).na.drop(subset=cols).checkpoint()
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(prof)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=2 ** 31 - 1, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    out = model.transform(scaled).withColumn("overall", (F.col(cols[0]) + F.col(cols[1]) + F.col(cols[2])) / 3.0)
    # One row per cluster: ranking k rows in a single window is bounded by k.
    order = out.groupBy("cluster").agg(F.avg("overall").alias("cluster_mean"))
    ranked = order.withColumn(
        "segment", F.row_number().over(Window.orderBy(F.desc("cluster_mean"), "cluster")) - 1)
    return out.join(ranked.select("cluster", "segment"), "cluster").select(
        "supplier_id", "items", *cols, F.col("segment").cast("int").alias("segment"))
