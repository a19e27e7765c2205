"""Removing export copies.

The exports deliver some records more than once; copies agree in every column, so one row
per record key is kept. Callers filter first and project the needed columns, so the
deduplicating aggregate shuffles only surviving rows, after a map-side pre-aggregation.
"""

from pyspark.sql import DataFrame


def distinct_entries(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per ``key`` value among copies that agree in every column."""
    return df.dropDuplicates(list(key))


def log_entries(t, rows: DataFrame) -> DataFrame:
    """``rows`` of the stock log of ``t``, one per log id; those of a deduplicated slice are so already."""
    return rows if t.log_sliced else distinct_entries(rows, ["log_id"])
