"""How ASINs compare.

An ASIN is a fixed-width key: trailing spaces are padding and do not count,
while case and leading spaces do. Every join and grouping on an ASIN goes
through :func:`asin_key` so the rule lives in one place.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def asin_key(col: Column | str) -> Column:
    """The comparable form of an ASIN: the value without trailing spaces."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def asin_lookup(col: Column | str, asin: str) -> Column:
    """Predicate for one ASIN.

    The ``startswith`` half is what Parquet can evaluate on row-group
    statistics, so a lookup skips the rest of the table; the second half is
    the exact rule.
    """
    c = F.col(col) if isinstance(col, str) else col
    wanted = asin.rstrip(" ")
    return c.startswith(wanted) & (asin_key(c) == F.lit(wanted))
