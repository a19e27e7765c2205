"""Joining decisions back to the rows that they were made for."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def row_key(*columns: str) -> Column:
    """Digest of ``columns``, never null, with a null unlike any value.

    A decision that rests on these columns alone is the same for all rows with one key. So it
    reaches rows without an id, and no row gets the decision of another that shares its id.
    """
    values = (F.col(c).cast("string") for c in columns)
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256))
