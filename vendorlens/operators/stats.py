"""Per-group statistics used by the peer benchmarks.

The benchmark of a group is ``(min + max + median) / 3`` of one value per member. Values are
held as whole units (10**-3 for prices, 10**-5 for pass rates) while the statistics are
formed, so the median of an even count is an exact half unit and ties compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def group_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median per group, ignoring nulls: the middle value or the mean of the middle two.

    Spark's exact percentile keeps one counter per distinct value of a group and merges
    partial buffers across tasks, so memory grows with distinct values, not rows.
    """
    return df.groupBy(*keys).agg(F.median(value).alias("median_value"))


def peer_stats(df: DataFrame, keys: list[str], units: str, scale: float,
               approx_accuracy: int | None = None) -> DataFrame:
    """Count, min, max, median and benchmark of a units column per group, in one aggregate.

    ``scale`` converts units back to values (1000.0 for prices). With ``approx_accuracy``
    the median is a value of the group whose rank error is at most ``n / approx_accuracy``.
    """
    v = F.col(units)
    med = (F.percentile_approx(v, 0.5, approx_accuracy).cast("double") if approx_accuracy
           else F.median(v))
    out = (df.where(v.isNotNull())
           .groupBy(*keys)
           .agg(F.count(v).alias("n"), F.min(v).alias("_min"), F.max(v).alias("_max"),
                med.alias("_med")))
    lo, hi, mid = F.col("_min"), F.col("_max"), F.col("_med")
    return out.select(*keys, "n", (lo / F.lit(scale)).alias("min_v"),
                      (hi / F.lit(scale)).alias("max_v"), (mid / F.lit(scale)).alias("median_v"),
                      benchmark(lo, hi, mid, scale).alias("benchmark"))


def peer_benchmark(df: DataFrame, keys: list[str], units: str, scale: float) -> DataFrame:
    """Per group: ``(min + max + median) / 3`` of one value per member, the scored one included."""
    return peer_stats(df, keys, units, scale).select(*keys, "benchmark")


def with_peer_stats(df: DataFrame, keys: list[str], units: str, scale: float) -> DataFrame:
    """Each row with its group's min, max, exact median and benchmark of a units column.

    The statistics are one partially combined aggregate per group, joined back to the rows, so
    a group with very many members never lands in one task. Nulls are ignored; a group without
    values, and rows with a null key, get nulls.
    """
    stats = peer_stats(df, keys, units, scale).drop("n")
    stats = stats.select(*(F.col(k).alias(f"_{k}") for k in keys), *(c for c in stats.columns if c not in keys))
    same = [F.col(k) == F.col(f"_{k}") for k in keys]
    return df.join(stats, same, "left").drop(*(f"_{k}" for k in keys))


def benchmark(lo: Column, hi: Column, mid: Column, scale: float = 1.0) -> Column:
    """Peer benchmark: the mean of the minimum, the maximum and the median.

    Formed on whole units and scaled once at the end, so a sole member's benchmark equals its
    own value exactly and scores as "at the benchmark".
    """
    return (lo + hi + mid) / F.lit(3.0) / F.lit(scale)


def group_position(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Ascending position and group size of each row (nulls first, as a sort places them)."""
    ordered = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first())
    whole = Window.partitionBy(*keys)
    return df.withColumns({"pos": F.row_number().over(ordered), "n": F.count("*").over(whole)})


def middle_rows(positioned: DataFrame) -> DataFrame:
    """Rows at the middle positions: n/2, n/2 + 0.5 or n/2 + 1 with non-integer division."""
    half = F.col("n") / F.lit(2.0)
    return positioned.where(F.col("pos").between(half, half + 1))


def partition_mean(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Group mean repeated on each row."""
    return df.withColumn("mean_value", F.avg(value).over(Window.partitionBy(*keys)))
