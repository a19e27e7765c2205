"""Properties that hold for any input: bounds, containment and independence from layout."""

import pytest
from pyspark.sql import functions as F

from tests import compare
from vendorlens.config import ScorecardConfig, latest_order_date
from vendorlens.operators.filters import family_items
from vendorlens.plans import price, quality, scorecard
from vendorlens.sources.readers import SourceTables


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    t = SourceTables.from_dir(spark, odd)
    return t, ScorecardConfig(latest_order_date(t.po_header))


def test_price_scores_are_bounded(odd_tables):
    t, cfg = odd_tables
    row = price.price_scorecard(t, cfg).agg(F.min("price_score"), F.max("price_score")).first()
    assert 0 <= row[0] <= row[1] <= 10


def test_three_factor_pairs_are_in_two_factor(odd_tables):
    t, cfg = odd_tables
    three = {(r.item_id, r.supplier_id): (r.price_score, r.lead_time_score)
             for r in scorecard.three_factor_scorecard(t, cfg).collect()}
    two = {(r.item_id, r.supplier_id): (r.price_score, r.lead_time_score)
           for r in scorecard.two_factor_scorecard(t, cfg).collect()}
    assert three and all(two[k] == v for k, v in three.items())


def test_layout_does_not_change_results(spark, odd_tables):
    t, cfg = odd_tables
    shuffled = SourceTables(
        po_header=t.po_header.repartition(7).orderBy(F.rand(1)),
        po_line=t.po_line.repartition(5).orderBy(F.rand(2)),
        item_master=t.item_master.repartition(3),
        movement=t.movement.repartition(11).orderBy(F.rand(3)),
    )
    a = compare.rows_of_spark(scorecard.three_factor_scorecard(t, cfg))
    b = compare.rows_of_spark(scorecard.three_factor_scorecard(shuffled, cfg))
    assert a == b


def test_sole_supplier_scores_five(odd_tables):
    t, cfg = odd_tables
    rates = quality.quality_scorecard(t, cfg)
    counts = rates.groupBy("item_id").agg(F.count("*").alias("n"))
    sole = rates.join(counts.where("n = 1"), "item_id").where(F.col("pass_rate_score").isNotNull())
    assert sole.count() > 0
    assert {r.pass_rate_score for r in sole.collect()} == {5.0}


def test_family_restriction_early_equals_late(odd_tables):
    t, cfg = odd_tables
    early = compare.rows_of_spark(quality.quality_scorecard(t, cfg))
    bench = quality.quality_benchmarks(t, cfg).select("item_id", "benchmark")
    rates = quality.pass_rates(t, cfg).join(
        family_items(t.item_master, cfg).select("item_id"), "item_id", "left_semi")
    from vendorlens.functions.scoring import quality_score
    late = rates.join(bench, "item_id", "left").select(
        "item_id", "supplier_id",
        quality_score(F.col("pass_rate").cast("double"), F.col("benchmark")).alias("s"))
    assert early == compare.rows_of_spark(late)
