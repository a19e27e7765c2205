"""Boundary values of the scoring formulas."""

import pytest
from pyspark.sql import functions as F

from vendorlens.functions import scoring
from vendorlens.functions.numeric import round_half_away


def _eval(spark, rows, schema, expr):
    kinds = [f.split()[1] for f in schema.split(",")]
    rows = [tuple(float(v) if k == "double" and v is not None else v for v, k in zip(r, kinds))
            for r in rows]
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize("p,s,want", [
    (100, 100, 5), (90, 100, 6), (50, 100, 10), (10, 100, 10), (150, 100, 0), (200, 100, 0),
    (0, 0, 0), (1, None, 0), (None, 100, None),
])
def test_price_score(spark, p, s, want):
    got = _eval(spark, [(p, s)], "p double, s double",
                scoring.price_score(F.col("p"), F.col("s")))[0]
    assert got == pytest.approx(want) if want is not None else got is None


@pytest.mark.parametrize("days,want", [(-1, 5), (8, 5), (9, 5.5), (18, 10), (19, 9.5), (37, 0.5),
                                       (38, 0), (39, 0)])
def test_timeliness_points(spark, days, want):
    z = scoring.lead_deviation(F.col("d"), 18.0, 2.0)
    got = _eval(spark, [(days,)], "d int", scoring.timeliness_points(z))[0]
    assert got == pytest.approx(want)


@pytest.mark.parametrize("days,qty,ordered,want", [
    (18, 50, 100, 5), (18, 120, 100, 12), (18, 1, 0, None), (39, 1, 0, 0)])
def test_receipt_score(spark, days, qty, ordered, want):
    z = scoring.lead_deviation(F.col("d"), 18.0, 2.0)
    got = _eval(spark, [(days, qty, ordered)], "d int, q long, o long",
                scoring.receipt_score(z, F.col("q"), F.col("o")))[0]
    assert got == pytest.approx(want) if want is not None else got is None


@pytest.mark.parametrize("r,s,want", [
    (0.8, 0.8, 5), (0.9, 0.8, 7.5), (1, 0.8, 10), (1.1, 0.8, 10), (0.4, 0.8, 2.5), (0, 0.8, 0),
    (1.3, 1.1, -5), (1.1, 1, None), (None, 0.8, None)])
def test_quality_score(spark, r, s, want):
    got = _eval(spark, [(r, s)], "r double, s double",
                scoring.quality_score(F.col("r"), F.col("s")))[0]
    assert got == pytest.approx(want) if want is not None else got is None


@pytest.mark.parametrize("r,s,want", [
    (0.7, 0.8, 2.5), (0.4, 0.8, 0), (0.3, 0.2, 7.5), (0.9, 0.2, 10), (0.7, 0.5, 7), (1, 1, 5),
    (0, 0, 0), (0.5, None, None), (0.5, 1.2, None)])
def test_symmetric_quality_score(spark, r, s, want):
    got = _eval(spark, [(r, s)], "r double, s double",
                scoring.symmetric_quality_score(F.col("r"), F.col("s")))[0]
    assert got == pytest.approx(want) if want is not None else got is None


@pytest.mark.parametrize("x,places,want", [
    (1.0005, 3, 1.001), (-1.0005, 3, -1.001), (2.5, 0, 3.0), (-2.5, 0, -3.0), (0.12344, 4, 0.1234),
    (-0.0001, 3, 0.0)])
def test_round_half_away(spark, x, places, want):
    got = _eval(spark, [(x,)], "x double", round_half_away(F.col("x"), places))[0]
    assert got == want
