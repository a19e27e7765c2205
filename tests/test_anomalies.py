"""Price anomalies: flagged rows meet their rule, and an injected entry error is caught."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.plans import price
from vendorlens.sources.readers import SourceTables


def test_flags_follow_their_rules(spark, sf001):
    t = SourceTables.from_dir(spark, sf001)
    cfg = ScorecardConfig(dt.date(2026, 6, 30))
    # A tighter limit than the default, so that ordinary price spread produces flags to check.
    rows = price.price_anomalies(t, cfg, limit=1.5).collect()
    assert {r.reason for r in rows} >= {"off_item_level", "jump"}
    for r in rows:
        off = r.price > 0 and abs(math.log(float(r.price) / r.item_median)) > 1.5 * r.spread
        jump = r.price > 0 and r.previous_median is not None and abs(math.log(float(r.price) / r.previous_median)) > 1.5 * r.spread
        assert r.reason == ("not_positive" if r.price <= 0 else "off_item_level" if off else "jump" if jump else None)


def test_each_item_has_its_own_spread(spark):
    """Made-up prices: a rise of a third is ordinary for one item and an anomaly for another."""
    cfg = ScorecardConfig(dt.date(2026, 6, 30))
    steady, wild = [10, 10.1, 9.9, 10.05, 9.95, 13.4], [10, 14, 7, 12, 8.5, 13.4]
    lines = [(f"PMS{i}", 0, i, 0, 1, item, Decimal(1), Decimal(0), Decimal(str(p)))
             for i, (item, p) in enumerate([*(("steady", p) for p in steady), *(("wild", p) for p in wild), ("steady", 0), ("wild", 5 * 10**9)])]
    heads = [(line[0], 0, "S", dt.date(2026, 5, 4), 1) for line in lines]
    t = SourceTables(spark.createDataFrame(heads, "po_id string, po_rev int, supplier_id string, order_date date, po_status int"),
                     spark.createDataFrame(lines, "po_id string, po_rev int, line_id long, line_type int, line_status int, item_id string, "
                                                  "ordered_qty decimal(20,6), received_qty decimal(20,6), price decimal(20,6)"), None, None)
    found = {(r.item_id, float(r.price), r.reason) for r in price.price_anomalies(t, cfg).collect()}
    assert found == {("steady", 13.4, "off_item_level"), ("steady", 0.0, "not_positive"), ("wild", 5e9, "off_item_level")}


def test_injected_entry_error_is_flagged(spark, sf001):
    t = SourceTables.from_dir(spark, sf001)
    cfg = ScorecardConfig(dt.date(2026, 6, 30))
    # A made-up order line copying a real one with its price typed a hundred times too high.
    line = (t.po_line.join(t.po_header.where("po_status = 1 and po_id like 'PMS%'")
                           .select("po_id", "po_rev"), ["po_id", "po_rev"])
            .where("line_type = 0 and line_status = 1 and price > 0 and item_id is not null")
            .orderBy("po_id", "line_id").limit(1))
    bad = line.withColumn("line_id", F.lit(999999).cast("long")).withColumn(
        "price", (F.col("price") * 100).cast("decimal(20,6)"))
    target = bad.first()
    t2 = SourceTables(t.po_header, t.po_line.unionByName(bad), t.item_master, t.movement)
    flagged = price.price_anomalies(t2, cfg).where(
        (F.col("po_id") == target.po_id) & (F.col("line_id") == 999999)).collect()
    assert len(flagged) == 1 and flagged[0].reason == "off_item_level"
    assert flagged[0].price == target.price and target.price > Decimal(0)
