"""Scorecards: the factors aligned per (item, supplier) and averaged.

Each factor is computed over all of its own pairs first, so a pair missing another factor
still shapes its peers' benchmarks; only then are the factors inner-joined. A null supplier
never matches in these joins and so never reaches a scorecard.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.numeric import round_half_away, to_units
from vendorlens.functions.scoring import total_score
from vendorlens.operators.filters import family_items, restrict_items, with_scoring_log
from vendorlens.plans import lead_time, price, quality
from vendorlens.sources.readers import SourceTables

PAIR = ["item_id", "supplier_id"]


def shared_inputs(t: SourceTables, cfg: ScorecardConfig) -> SourceTables:
    """The tables with the stock log narrowed to the one deduplicated slice all factors read.

    With several reporting dates, a row counts in every window that holds it. All factors score family
    items only, each against its own peers, so the rows of other items are left out before that.
    """
    if cfg.dates and not t.log_sliced:
        family = family_items(t.item_master, cfg)
        t = replace(t, po_line=restrict_items(t.po_line, family), movement=restrict_items(t.movement, family))
    return with_scoring_log(t, cfg)


def align_scores(*scores: DataFrame, by: list[str] = []) -> DataFrame:
    """Pairs present in every score table, for each value of ``by``."""
    out = scores[0]
    for s in scores[1:]:
        out = out.join(s, [*by, *PAIR])
    return out


def _lead(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    return lead_time.lead_time_scorecard(t, cfg).select(
        *cfg.by, *PAIR, round_half_away(F.col("lead_time_score"), 3).alias("lead_time_score"))


def _quality(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    return quality.quality_scorecard(t, cfg).select(
        *cfg.by, *PAIR, round_half_away(F.col("pass_rate_score"), 5).alias("pass_rate_score"))


def three_factor_scorecard(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Price (3 places), lead time (3 places) and quality (5 places) with their mean."""
    t = shared_inputs(t, cfg)
    out = align_scores(price.price_scorecard(t, cfg), _lead(t, cfg), _quality(t, cfg), by=cfg.by)
    return out.select(*cfg.by, *PAIR, "price_score", "lead_time_score", "pass_rate_score",
                      total_score(F.col("price_score"), F.col("lead_time_score"),
                                  F.col("pass_rate_score")).alias("total_score"))


def weighted_scorecard(t: SourceTables, cfg: ScorecardConfig, price_weight: float = 2.0,
                       lead_time_weight: float = 1.0, quality_weight: float = 1.0) -> DataFrame:
    """The three-factor scorecard with a weighted mean as total.

    Only the weights' proportions matter. A missing factor leaves the total null, even with weight
    0. Weights that are null, negative or not finite, or all zero, raise a ValueError.
    """
    weights = [price_weight, lead_time_weight, quality_weight]
    if any(w is None or not math.isfinite(w) or w < 0 for w in weights) or not any(weights):
        raise ValueError(f"weights must be zero or more, and not all zero: {weights}")
    shares = [float(w) / float(max(weights)) for w in weights]
    price_part, lead_part, quality_part = (
        F.col(c) * share for c, share in zip(("price_score", "lead_time_score", "pass_rate_score"), shares))
    return three_factor_scorecard(t, cfg).withColumn(
        "total_score", (price_part + lead_part + quality_part) / sum(shares))


def two_factor_scorecard(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Price and lead time with their mean; a superset of the three-factor pairs."""
    t = shared_inputs(t, cfg)
    out = align_scores(price.price_scorecard(t, cfg), _lead(t, cfg), by=cfg.by)
    return out.select(*cfg.by, *PAIR, "price_score", "lead_time_score",
                      total_score(F.col("price_score"), F.col("lead_time_score"))
                      .alias("total_score"))


def score_details(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """The inputs behind each three-factor pair: prices, rates, peer statistics, quantities."""
    t = shared_inputs(t, cfg)
    p = price.price_details(t, cfg).drop("price_score")
    lt = lead_time.lead_time_details(t, cfg).drop("lead_time_score")
    q = quality.quality_details(t, cfg).drop("pass_rate_score")
    return align_scores(p, lt, q).select(
        *PAIR, "price", "price_min", "price_max", "price_median", "price_benchmark",
        "po_count", "inspected_qty", "passed_qty", "pass_rate", "rate_min", "rate_max",
        "rate_median", "rate_benchmark")


def supplier_overall_scores(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Per supplier over its three-factor rows: counts and the mean, min and max total."""
    card = three_factor_scorecard(t, cfg)
    tot = F.col("total_score")
    # A total is a third of a sum of 10**-5 multiples; sum it as whole units of 1/300000.
    u = to_units(tot, 5, 3.0)
    return card.groupBy(*cfg.by, "supplier_id").agg(
        F.count("*").alias("items"), F.count(tot).alias("scored_items"),
        (F.try_divide(F.sum(u).cast("double"), F.count(u)) / F.lit(3e5)).alias("mean_total"),
        F.min(tot).alias("min_total"), F.max(tot).alias("max_total"))


def item_supplier_ranking(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Competition rank of each supplier of an item by total score (ties share a rank)."""
    card = three_factor_scorecard(t, cfg)
    by_total = Window.partitionBy("item_id").orderBy(F.col("total_score").desc_nulls_last())
    return card.select(
        *PAIR, "total_score",
        F.when(F.col("total_score").isNull(), F.lit(None))
        .otherwise(F.rank().over(by_total)).cast("int").alias("rank"),
        F.count("*").over(Window.partitionBy("item_id")).alias("suppliers"))


def best_supplier_per_item(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """The best-scoring supplier of each item (ties to the smallest id) and its lead."""
    card = three_factor_scorecard(t, cfg).where(F.col("total_score").isNotNull())
    order = Window.partitionBy("item_id").orderBy(F.col("total_score").desc(),
                                                  F.col("supplier_id").asc())
    ranked = card.withColumns({"rn": F.row_number().over(order),
                               "next_total": F.lead("total_score").over(order)})
    return ranked.where(F.col("rn") == 1).select(
        "item_id", "supplier_id", "total_score",
        (F.col("total_score") - F.col("next_total")).alias("runner_up_gap"))


def item_supplier_coverage(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """Per item: how many suppliers each factor scored and how many reached the scorecard."""
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("item_id").agg(F.count("*").alias(name))

    t = shared_inputs(t, cfg)
    parts = [counted(price.price_scorecard(t, cfg), "priced"),
             counted(lead_time.lead_time_scorecard(t, cfg), "timed"),
             counted(quality.quality_scorecard(t, cfg), "inspected")]
    items = parts[0]
    for p in parts[1:]:
        items = items.join(p, "item_id", "full")
    items = items.join(counted(three_factor_scorecard(t, cfg), "complete"), "item_id", "left")
    return items.select("item_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                     for c in ("priced", "timed", "inspected", "complete")])


def scorecard_run_comparison(t: SourceTables, cfg_a: ScorecardConfig,
                             cfg_b: ScorecardConfig) -> DataFrame:
    """Pairs of the three-factor scorecard at either date with both totals and the change."""
    a = three_factor_scorecard(t, cfg_a).select(*PAIR, F.col("total_score").alias("total_a"),
                                                F.lit(True).alias("in_a"))
    b = three_factor_scorecard(t, cfg_b).select(*PAIR, F.col("total_score").alias("total_b"),
                                                F.lit(True).alias("in_b"))
    both = a.join(b, PAIR, "full")
    return both.select(
        *PAIR, "total_a", "total_b", (F.col("total_b") - F.col("total_a")).alias("delta"),
        F.when(F.col("in_a") & F.col("in_b"), "both").when(F.col("in_b"), "new")
        .otherwise("dropped").alias("change"))
