"""Exact rounding helpers against Python's decimal arithmetic on random inputs."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from vendorlens.functions.numeric import decimal_units, ratio_units

micro = st.integers(min_value=-10**12, max_value=10**12).map(lambda n: Decimal(n).scaleb(-6))


def _expected_units(num: Decimal, den: Decimal, places: int):
    if den == 0:
        return None
    exact = Decimal(num) / Decimal(den)
    return int((exact * Decimal(10) ** places).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(micro, micro), min_size=1, max_size=200))
def test_ratio_units_round_half_away(spark, pairs):
    from decimal import localcontext
    df = spark.createDataFrame(pairs, "n decimal(30,6), d decimal(30,6)")
    got = [r[0] for r in df.select(ratio_units("n", "d", 5)).collect()]
    with localcontext() as ctx:
        ctx.prec = 80
        want = [_expected_units(n, d, 5) for n, d in pairs]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(micro.filter(lambda v: v >= 0), min_size=1, max_size=200))
def test_decimal_units_round_half_away(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p decimal(20,6)")
    got = [r[0] for r in df.select(decimal_units(F.col("p"), 3)).collect()]
    want = [int((v * 1000).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


def test_ties_round_away_from_zero(spark):
    rows = [(Decimal("1"), Decimal("8")), (Decimal("-1"), Decimal("8")), (Decimal("5"), Decimal("0")),
            (Decimal("900000000.000001"), Decimal("0.000003"))]
    df = spark.createDataFrame(rows, "n decimal(30,6), d decimal(30,6)")
    # 1/8 = 0.125 exactly: halfway between two units of 10**-2.
    assert [r[0] for r in df.select(ratio_units("n", "d", 2)).collect()] == [
        13, -13, None, 30000000000000033]
