"""Scoring formulas on columns.

All scores are on a 0-10 scale with 5 meaning "at the benchmark". Each formula is a native
expression, so it is evaluated inside whole-stage code generation.
"""

import math

from pyspark.sql import Column, functions as F

from vendorlens.functions.numeric import clamp

def _null() -> Column:
    return F.lit(None).cast("double")


def price_score(p: Column, s: Column) -> Column:
    """One point per 10% below the benchmark ``s``, 5 at the benchmark, bounded to [0, 10].

    A zero or missing benchmark scores 0; a missing price against a benchmark scores null.
    """
    raw = F.lit(5.0) - F.lit(10.0) * (p - s) / s
    return (F.when(s.isNull() | (s == 0), F.lit(0.0))
            .when(p.isNull(), _null())
            .otherwise(clamp(raw, 0.0, 10.0)))


def lead_step(target: float) -> float:
    """Days per point of the timeliness score: ``ceil(target / 10)``, 2 for an 18-day standard."""
    return float(math.ceil(target / 10))


def lead_deviation(days: Column, target: float, step: float) -> Column:
    """``z = (days - target) / step``: steps early (negative) or late (positive)."""
    return (days - F.lit(target)) / F.lit(step)


def timeliness_points(z: Column) -> Column:
    """5 when at least five steps early, ``10 - |z|`` up to ten steps late, 0 after that."""
    return (F.when(z.isNull(), _null())
            .when(z <= -5, F.lit(5.0))
            .when(z <= 10, F.lit(10.0) - F.abs(z))
            .otherwise(F.lit(0.0)))


def receipt_score(z: Column, qty: Column, ordered: Column) -> Column:
    """Timeliness points weighted by the receipt's share of the ordered quantity.

    Late receipts score a literal 0 without dividing; otherwise a zero or missing ordered
    quantity gives null. The share is not capped, so over-delivery can score above 10.
    """
    return (F.when(z > 10, F.lit(0.0))
            .otherwise(F.try_divide(timeliness_points(z) * qty, ordered)))


def quality_score(r: Column, s: Column) -> Column:
    """Pass rate ``r`` against benchmark ``s``: above it scales to 10 at a rate of 1, below it
    to 0 at a rate of 0, and exactly at it scores 5. Null when a divisor would be zero.
    """
    above = F.when(F.lit(1.0) - s == 0, _null()).otherwise(
        F.least(F.lit(10.0), F.lit(5.0) + F.lit(5.0) * (r - s) / (F.lit(1.0) - s)))
    below = F.when(s == 0, _null()).otherwise(
        F.greatest(F.lit(0.0), F.lit(5.0) + F.lit(5.0) * (r - s) / s))
    return (F.when(r.isNull() | s.isNull(), _null())
            .when(r > s, above)
            .when(r < s, below)
            .otherwise(F.lit(5.0)))


def symmetric_quality_score(r: Column, s: Column) -> Column:
    """Alternative quality formula whose slope depends on which side of 0.5 the benchmark is.

    Kept for comparison: it reacts strongly to extreme benchmarks, so it is not the default.
    """
    return (F.when(r.isNull() | s.isNull(), _null())
            .when((s > 0.5) & (s < 1), F.greatest(
                F.lit(0.0), F.lit(5.0) + F.lit(5.0) * (r - s) / (F.lit(1.0) - s)))
            .when((s > 0) & (s < 0.5), F.least(
                F.lit(10.0), F.lit(5.0) + F.lit(5.0) * (r - s) / s))
            .when(s == 0.5, F.lit(5.0) + F.lit(10.0) * (r - F.lit(0.5)))
            .when(s == 1, F.lit(5.0))
            .when(s == 0, F.lit(0.0))
            .otherwise(_null()))


def total_score(*scores: Column) -> Column:
    """Equal-weight mean of the scores; null if any is null."""
    total = scores[0]
    for s in scores[1:]:
        total = total + s
    return total / F.lit(float(len(scores)))
