"""Text predicates on codes. All comparisons are binary: case and blanks matter."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, functions as F


def has_prefix(c: Column, *prefixes: str) -> Column:
    """True when ``c`` starts with one of ``prefixes``. Pushes down to Parquet as StringStartsWith."""
    return reduce(or_, map(c.startswith, prefixes))


def has_suffix(c: Column, suffix: str) -> Column:
    """True when ``c`` ends with ``suffix`` exactly (a trailing blank fails)."""
    return c.endswith(suffix)


def lot_key(note: Column, delimiter: str = "|") -> Column:
    """Lot number of a note: the text before the first ``delimiter``, or the whole note."""
    return F.substring_index(note, delimiter, 1)
