"""Exact money arithmetic.

Prices are DECIMAL(6,2). All arithmetic runs on whole cents in 64-bit
integers, and every result that needs two decimals is truncated toward zero
to a whole cent, the way the catalog narrows computed values. Averages are
therefore sum-of-cents divided by count with integer division, never a
rounded floating or decimal mean.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


PRICE_TYPE = "decimal(6,2)"
ONE_CENT = Decimal("0.01")


def to_cents(col: Column | str) -> Column:
    """A decimal price as whole cents (bigint); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(100)).cast("bigint")


def from_cents(col: Column | str) -> Column:
    """Whole cents as a DECIMAL(6,2) price; values out of range give null."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(20,0)") * F.lit(ONE_CENT)).try_cast(PRICE_TYPE)


def int_div(dividend: Column, divisor: Column) -> Column:
    """Integer division truncating toward zero; null when the divisor is 0."""
    return F.when(divisor != 0, F.call_function("div", dividend, divisor))


TRUNCATE = "truncate"
HALF_UP = "half_up"


def divide_cents(dividend: Column, divisor: Column, rounding: str = TRUNCATE) -> Column:
    """``dividend / divisor`` as whole cents; null when the divisor is 0.

    ``truncate`` drops the fraction (toward zero), as the catalog narrows
    computed values; ``half_up`` rounds halves away from zero instead.
    """
    quotient = int_div(dividend, divisor)
    if rounding == TRUNCATE:
        return quotient
    if rounding != HALF_UP:
        raise ValueError(f"unknown rounding {rounding!r}")
    remainder = dividend - quotient * divisor
    away = F.when(F.abs(remainder) * 2 >= F.abs(divisor), F.signum(dividend) * F.signum(divisor)).otherwise(F.lit(0))
    return quotient + away.cast("bigint")


def truncated_mean_cents(sum_cents: Column, count: Column, rounding: str = TRUNCATE) -> Column:
    """Mean in cents, truncated toward zero by default; null for an empty group."""
    return divide_cents(sum_cents.cast("bigint"), count, rounding)


def price_stats_columns(
    new_col: str = "low_new_price", used_col: str = "low_used_price", rounding: str = TRUNCATE
) -> list[Column]:
    """The six aggregates of the price summary, as one aggregation pass.

    avg_* is the exact mean of the non-null prices truncated to the cent;
    min_* and max_* are over non-null prices. All are null when no price is
    present. Sums of cents are exact and combine across partitions, so the
    aggregation runs partially on every partition before any shuffle.
    """
    out = []
    for name, src in (("new", new_col), ("used", used_col)):
        cents = to_cents(src)
        out.append(from_cents(truncated_mean_cents(F.sum(cents), F.count(cents), rounding)).alias(f"avg_{name}"))
    out += [
        F.min(new_col).cast(PRICE_TYPE).alias("min_new"),
        F.min(used_col).cast(PRICE_TYPE).alias("min_used"),
        F.max(new_col).cast(PRICE_TYPE).alias("max_new"),
        F.max(used_col).cast(PRICE_TYPE).alias("max_used"),
    ]
    return out


__all__ = [
    "PRICE_TYPE",
    "divide_cents",
    "from_cents",
    "int_div",
    "price_stats_columns",
    "to_cents",
    "truncated_mean_cents",
]
