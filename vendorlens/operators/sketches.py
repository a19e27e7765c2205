"""Bounded-memory summaries for very large logs.

Spark's sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna summary behind
``percentile_approx``) are aggregate buffers: each task builds a small sketch for its rows and
the sketches merge after the shuffle, so no group's rows are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def frequent_values(df: DataFrame, value: str, phi: float) -> DataFrame:
    """Values occurring in at least ``phi`` of the rows, with their count and share.

    Counts come from a hash aggregate that combines map-side, so the shuffle carries at most
    one row per value and task. The total is a scalar subquery of the same plan, so no data
    passes through the driver. Exact counts satisfy any heavy-hitter error bound.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return (counts.where(F.col("est_count") >= F.lit(phi) * total)
            .select(value, "est_count", (F.col("est_count") / total).alias("share")))
