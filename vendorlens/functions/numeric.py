"""Exact numeric helpers.

Scores are doubles, but every rounding point and every sum is done on integers or decimals, so
the results do not depend on row order, partitioning or the engine that evaluates them.
"""

from pyspark.sql import Column, functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero, as a double."""
    scale = float(10 ** places)
    units = F.when(x < 0, -F.floor(-x * scale + 0.5)).otherwise(F.floor(x * scale + 0.5))
    return units / scale


def to_units(x: Column, places: int, factor: float = 1.0) -> Column:
    """``x * factor`` as a whole number of 10**-places units, rounded half away from zero.

    The type holds the sum of any units, so an absurd value can't stop the sum that it goes into.
    """
    units = x * (float(10 ** places) * factor)
    small = F.when(units < 0, -F.floor(0.5 - units)).otherwise(F.floor(units + 0.5))
    return F.when(F.abs(units) < 2.0 ** 62, small.cast("decimal(28,0)")).otherwise(units.try_cast("decimal(28,0)"))


def decimal_units(x: Column, places: int) -> Column:
    """A decimal rounded half away from zero to ``places``, as a long count of units."""
    return (F.round(x, places) * F.lit(10 ** places)).cast("long")


def trunc_long(x: Column) -> Column:
    """Truncate a decimal toward zero to a long; null where a long can't hold it."""
    return x.try_cast("long")


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is zero or null."""
    return F.try_divide(num, den)


def clamp(x: Column, low: float, high: float) -> Column:
    """Bound ``x`` to [low, high]; a null stays null (``greatest``/``least`` would skip it)."""
    return F.when(x < low, F.lit(low)).when(x > high, F.lit(high)).otherwise(x)


def ratio_units(num: str, den: str, places: int) -> Column:
    """Units of 10**-places of ``num / den``, two decimal columns of scale at most 6.

    Rounded half away from zero with exact integer division on micro-units, so no intermediate
    rounding can move a tie. Null when ``den`` is zero or null.
    """
    n = f"cast(`{num}` * 1000000 as decimal(38,0))"
    d = f"cast(`{den}` * 1000000 as decimal(38,0))"
    q = f"((2 * abs({n}) * {10 ** places} + abs({d})) div (2 * abs({d})))"
    return F.expr(
        f"case when {d} = 0 then null when ({n} < 0) <> ({d} < 0) then -{q} else {q} end"
    ).cast("long")
