"""Regular, exchange and salvage orders of the same item side by side."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.numeric import safe_divide
from vendorlens.plans.lead_time import matched_receipts
from vendorlens.plans.price import order_lines, spend
from vendorlens.sources.readers import SourceTables

KIND_CHARS = 3


def order_kind_comparison(t: SourceTables, cfg: ScorecardConfig, kinds: tuple[str, ...] = ("PMS", "EXC", "SLV")) -> DataFrame:
    """Orders, mean price and mean lead days per item and kind of order in the trailing window.

    A kind is the three-character prefix of an order's id. ``avg_price`` is weighted by quantity,
    and ``price_ratio`` compares it with that of the first kind. Returns don't count as deliveries.
    """
    if not kinds or any(len(k) != KIND_CHARS for k in kinds):
        raise ValueError(f"kinds must be order prefixes of {KIND_CHARS} characters")
    cfg = replace(cfg, po_prefixes=tuple(dict.fromkeys(kinds)))
    by_kind = "item_id", F.substring("po_id", 1, KIND_CHARS).alias("kind")
    quantity = F.sum(F.when(F.col("price").isNotNull(), F.col("ordered_qty"))).cast("double")
    lines = order_lines(t, cfg).where("item_id is not null")
    prices = lines.groupBy(*by_kind).agg(F.count_distinct("po_id").alias("orders"), safe_divide(spend(), quantity).alias("avg_price"))
    days = matched_receipts(t, cfg).where("received_qty > 0").groupBy(*by_kind).agg(F.avg("lead_days").alias("mean_lead_days"))
    base = prices.where(F.col("kind") == kinds[0]).select("item_id", F.col("avg_price").alias("base_price"))
    return (prices.join(base, "item_id", "left").join(days, ["item_id", "kind"], "left")
            .select("item_id", "kind", "orders", "avg_price",
                    safe_divide(F.col("avg_price"), F.col("base_price")).alias("price_ratio"), "mean_lead_days"))
