"""Date expressions."""

from pyspark.sql import Column, functions as F


def lead_days(received: Column, ordered: Column) -> Column:
    """Calendar days from order to receipt."""
    return F.datediff(received, ordered)


def compact_date(c: Column) -> Column:
    """A ``yyyyMMdd`` text date as a date (null when it does not parse)."""
    return F.try_to_date(c, "yyyyMMdd")
