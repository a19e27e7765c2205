"""Forecasts judged on held-out history: they must beat the overall-mean baseline."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.plans import forecast
from vendorlens.sources.readers import SourceTables

TRAIN_END = dt.date(2026, 1, 31)
TEST_END = dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return SourceTables.from_dir(spark, sf001)


def _errors(df, pred, truth):
    row = df.agg(F.avg(F.abs(F.col(pred) - F.col(truth))).alias("mae"),
                 F.avg((F.col(pred) - F.col(truth)) ** 2).alias("mse"), F.count("*").alias("n")).first()
    return row.mae, row.mse, row.n


def test_lead_days_beat_overall_mean(tables):
    train = forecast.delivery_history(tables, ScorecardConfig(TRAIN_END))
    later = forecast.delivery_history(tables, ScorecardConfig(TEST_END)).where(
        F.col("order_date") > F.lit(TRAIN_END))
    est = forecast.pooled_estimate(later, train, F.col("lead_days"), 5.0, low=0.0)
    overall = train.agg(F.avg("lead_days")).first()[0]
    model_mae, _, n = _errors(est, "estimate", "lead_days")
    base_mae, _, _ = _errors(est.withColumn("base", F.lit(overall)), "base", "lead_days")
    assert n > 100
    assert model_mae < base_mae


def test_late_risk_beats_overall_rate(tables):
    late = (F.col("lead_days") > 18).cast("double")
    train = forecast.delivery_history(tables, ScorecardConfig(TRAIN_END))
    later = forecast.delivery_history(tables, ScorecardConfig(TEST_END)).where(
        F.col("order_date") > F.lit(TRAIN_END)).withColumn("late", late)
    est = forecast.pooled_estimate(later, train, late, 5.0, low=0.0, high=1.0)
    rate = train.agg(F.avg(late)).first()[0]
    _, model_brier, _ = _errors(est, "estimate", "late")
    _, base_brier, _ = _errors(est.withColumn("base", F.lit(rate)), "base", "late")
    assert model_brier < base_brier


def test_lot_pass_share_beats_overall_mean(tables):
    lots = forecast.lot_history(tables, ScorecardConfig(TEST_END))
    train = lots.where(F.col("received") <= F.lit(TRAIN_END))
    test = lots.where(F.col("received") > F.lit(TRAIN_END))
    est = forecast.pooled_estimate(test, train, F.col("pass_share"), 3.0, low=0.0, high=1.0)
    overall = train.agg(F.avg("pass_share")).first()[0]
    model_mae, _, n = _errors(est, "estimate", "pass_share")
    base_mae, _, _ = _errors(est.withColumn("base", F.lit(overall)), "base", "pass_share")
    assert n > 100
    assert model_mae <= base_mae


def test_waiting_lines_are_compared_with_longer_deliveries(spark):
    day = lambda waited: dt.date(2024, 6, 30) - dt.timedelta(waited)
    days = {("V", "A"): [5, 10, 17, 20, 30], ("V", "B"): [12], ("W", "A"): [40, 3]}
    history = spark.createDataFrame([(s, i, n) for (s, i), all_days in days.items() for n in all_days],
                                    "supplier_id string, item_id string, lead_days int")
    lines = spark.createDataFrame([("V", "A", day(w)) for w in (0, 9, 10, 17, 18, 25, 40, 400)] + [("X", "C", day(12))],
                                  "supplier_id string, item_id string, order_date date")
    got = {(r.supplier_id, r.waited): r for r in forecast.outlook(lines, history, ScorecardConfig(dt.date(2024, 6, 30)), 5.0).collect()}
    every = [n for all_days in days.values() for n in all_days]
    for (supplier, waited), r in got.items():
        item = "A" if supplier == "V" else "C"
        for result, value, unknown, high in ((r.lead_days, float, waited + 1, 1e9), (r.late_share, lambda n: n > 18, waited >= 18, 1)):
            mean = lambda ns, prior: (sum(map(value, ns)) + 5 * prior) / (len(ns) + 5)
            longer = lambda test: [n for k, ns in days.items() if test(k) for n in ns if n > waited]
            rest = [value(n) for n in every if n > waited]
            overall = sum(rest) / len(rest) if rest else unknown
            prior = mean(longer(lambda k: k[1] == item), overall) + mean(longer(lambda k: k[0] == supplier), overall) - overall
            assert result == pytest.approx(mean(longer(lambda k: k == (supplier, item)), min(high, max(unknown, prior))))
    assert got["V", 0].late_share < got["V", 10].late_share < got["V", 17].late_share <= got["V", 18].late_share == 1
    assert got["V", 400].lead_days == 401 and got["X", 12].basis == "overall"


def test_forecast_outputs_are_in_range(spark, tables):
    cfg = ScorecardConfig(TEST_END)
    lt = forecast.lead_time_forecast(tables, cfg)
    assert lt.where("predicted_lead_days < 0 or predicted_lead_days is null").count() == 0
    risk = forecast.late_delivery_risk(tables, cfg)
    assert risk.where("late_probability < 0 or late_probability > 1").count() == 0
    assert lt.count() == risk.count() > 0
    lots = forecast.lot_pass_forecast(tables, cfg)
    assert lots.where("predicted_pass_share < 0 or predicted_pass_share > 1").count() == 0


def test_segments_are_compact_and_repeatable(tables):
    cfg = ScorecardConfig(TEST_END)
    cols = ["mean_price_score", "mean_lead_time_score", "mean_pass_rate_score"]
    a = {r.supplier_id: r.segment for r in forecast.supplier_segments(tables, cfg).collect()}
    seg = forecast.supplier_segments(tables, cfg)
    b = {r.supplier_id: r.segment for r in seg.collect()}
    assert a == b and len(set(a.values())) == 3

    def within(df, label):
        means = df.groupBy(label).agg(*[F.avg(c).alias("m_" + c) for c in cols])
        d = df.join(means, label)
        return d.agg(F.sum(sum((F.col(c) - F.col("m_" + c)) ** 2 for c in cols))).first()[0]

    random = seg.withColumn("rnd", (F.abs(F.hash("supplier_id")) % 3))
    assert within(seg, "segment") < within(random, "rnd")
